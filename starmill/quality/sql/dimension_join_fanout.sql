-- uses: dim_customers, dim_products
SELECT dimension_name, natural_id, count(*) AS row_count
FROM (
    SELECT 'dim_customers', customer_id FROM dim_customers UNION ALL SELECT 'dim_products', product_id FROM dim_products
) AS ids (dimension_name, natural_id)
GROUP BY ALL
HAVING row_count > 1
