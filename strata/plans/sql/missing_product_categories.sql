SELECT min(p.cat_id) AS cat_id FROM silver_products p
WHERE p.cat_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
GROUP BY upper(rtrim(p.cat_id))
