-- uses: dim_products
SELECT *, (dimension_rows - 1) * sales_lines AS extra_fact_rows
FROM (
    SELECT product_number, count(*) AS dimension_rows, count(DISTINCT category_id) AS category_ids,
           (SELECT count(*) FROM crm_sales_details WHERE sls_prd_key = product_number) AS sales_lines
    FROM dim_products
    WHERE product_number IS NOT NULL
    GROUP BY product_number
)
WHERE dimension_rows > 1
