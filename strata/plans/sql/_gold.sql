-- The gold star schema over the silver tables, numbered by a global window.
enriched_customers AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number,
         ci.cst_firstname AS first_name, ci.cst_lastname AS last_name,
         la.cntry AS country, ci.cst_marital_status AS marital_status,
         CASE WHEN upper(rtrim(ci.cst_gndr)) <> 'N/A' THEN ci.cst_gndr
              ELSE coalesce(ca.gen, 'n/a') END AS gender,
         ca.bdate AS birthdate, ci.cst_create_date AS create_date
  FROM silver_customers ci
  LEFT JOIN silver_demographics ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
  LEFT JOIN silver_locations la ON upper(rtrim(ci.cst_key)) = upper(rtrim(la.cid))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (
           ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
                    first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
                    marital_status ASC NULLS FIRST, gender ASC NULLS FIRST,
                    birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, gender,
         birthdate, create_date
  FROM enriched_customers
),
enriched_products AS (
  SELECT pn.prd_id AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
         pc.id AS category_id, pc.cat AS category, pc.subcat AS subcategory,
         pc.maintenance AS maintenance, pn.prd_cost AS cost, pn.prd_line AS product_line,
         pn.prd_start_dt AS start_date
  FROM silver_products pn
  LEFT JOIN silver_categories pc ON upper(rtrim(pn.cat_id)) = upper(rtrim(pc.id))
  WHERE pn.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (
           ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
                    product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
                    category_id ASC NULLS FIRST, category ASC NULLS FIRST,
                    subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
                    cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key,
         product_id, product_number, product_name, category_id, category, subcategory,
         maintenance, cost, product_line, start_date
  FROM enriched_products
),
fact_sales AS (
  SELECT sd.sls_ord_num AS order_number, pr.product_key, cu.customer_key,
         sd.sls_order_dt AS order_date, sd.sls_ship_dt AS shipping_date, sd.sls_due_dt AS due_date,
         sd.sls_sales AS sales_amount, sd.sls_quantity AS quantity, sd.sls_price AS price
  FROM silver_sales sd
  LEFT JOIN dim_products pr ON upper(rtrim(sd.sls_prd_key)) = upper(rtrim(pr.product_number))
  LEFT JOIN dim_customers cu ON sd.sls_cust_id = cu.customer_id
)
