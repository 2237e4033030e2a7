SELECT c.id, c.cat, c.subcat, c.maintenance, 'duplicate_id' AS issue
FROM silver_categories c
WHERE c.id IS NOT NULL
  AND (SELECT count(*) FROM silver_categories o WHERE upper(rtrim(o.id)) = upper(rtrim(c.id))) > 1
UNION ALL
SELECT id, cat, subcat, maintenance, 'null_id' FROM silver_categories WHERE id IS NULL
UNION ALL
SELECT id, cat, subcat, maintenance, 'blank_name' FROM silver_categories
WHERE cat IS NULL OR rtrim(cat) = '' OR subcat IS NULL OR rtrim(subcat) = ''
