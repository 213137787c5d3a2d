-- uses: dim_customers, dim_products
SELECT 'dim_customers' AS table_name, column_name, raw_value, count(*) AS row_count
FROM dim_customers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (gender, marital_status, country))
GROUP BY ALL
UNION ALL
SELECT 'dim_products', column_name, raw_value, count(*)
FROM dim_products
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (category, subcategory, maintenance, product_line))
GROUP BY ALL
