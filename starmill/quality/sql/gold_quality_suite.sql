-- uses: dim_customers, dim_products, fact_sales, dimension_join_fanout
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_key_repeats', count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'product_key_repeats', count(*) FROM (SELECT 1 FROM dim_products GROUP BY product_key HAVING count(*) > 1)
    UNION ALL SELECT 'customer_id_repeats', count(*) FROM dimension_join_fanout WHERE dimension_name = 'dim_customers'
    UNION ALL SELECT 'product_id_repeats', count(*) FROM dimension_join_fanout WHERE dimension_name = 'dim_products'
    UNION ALL SELECT 'unknown_genders', count(*) FROM dim_customers WHERE gender NOT IN ('Male', 'Female', 'n/a')
    UNION ALL SELECT 'facts_without_customer', count(*) - count(customer_key) FROM fact_sales
    UNION ALL SELECT 'facts_without_product', count(*) - count(product_key) FROM fact_sales
    UNION ALL SELECT 'extra_fact_rows', count(*) - (SELECT count(*) FROM crm_sales_details) FROM fact_sales
) AS counts (check_name, violations)
