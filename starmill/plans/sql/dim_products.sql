-- uses: silver_products
SELECT row_number() OVER (ORDER BY start_date, product_number, product_id, product_name, category_id, category,
                                   subcategory, maintenance, cost, product_line) AS product_key, *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM (FROM silver_products WHERE prd_end_dt IS NULL) LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
) AS described (product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
                product_line, start_date)
