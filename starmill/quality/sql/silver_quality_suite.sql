-- uses: silver_customers, silver_products, silver_sales, silver_demographics
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_id_keys', count(*) FROM (SELECT 1 FROM silver_customers GROUP BY cst_id HAVING count(cst_id) <> 1)
    UNION ALL
    SELECT 'product_id_keys', count(*) FROM (SELECT 1 FROM silver_products GROUP BY prd_id HAVING count(prd_id) <> 1)
    UNION ALL
    SELECT 'untrimmed_names', count(*) FROM silver_customers
    WHERE regexp_matches(cst_firstname, '^ | $') OR regexp_matches(cst_lastname, '^ | $')
    UNION ALL
    SELECT 'prefixed_customer_keys', count(*) FROM silver_customers WHERE contains(cst_key, 'NAS')
    UNION ALL
    SELECT 'inverted_validity', count(*) FROM silver_products WHERE prd_end_dt < prd_start_dt
    UNION ALL
    SELECT 'order_after_ship_or_due', count(*) FROM silver_sales WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
    UNION ALL
    SELECT 'inconsistent_lines', count(*) FROM silver_sales
    WHERE (sls_quantity > 0 AND sls_price > 0 AND sls_quantity::BIGINT * sls_price = sls_sales) IS NOT TRUE
    UNION ALL
    SELECT 'future_birthdates', count(*) FROM silver_demographics WHERE bdate > DATE '2025-01-01'
) AS counts (check_name, violations)
