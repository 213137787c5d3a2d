-- uses: dim_customers, dim_products, fact_sales
SELECT 'fact_sales' AS relation_name, count(*) AS row_count, count(DISTINCT customer_key) AS customer_keys,
       count(DISTINCT product_key) AS product_keys
FROM fact_sales
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key) FROM dim_products
