-- uses: csv_read_products, csv_read_sales
SELECT file_name, line_no, extract_date, 'prd_cost' AS column_name, 'not_integer' AS reason, prd_cost AS raw_value
FROM csv_read_products
WHERE NOT regexp_full_match(prd_cost, '[\s\v]*[+-]?\d+[\s\v]*')
   OR prd_cost IS NOT NULL AND try_cast(prd_cost AS INT) IS NULL
UNION ALL
SELECT file_name, line_no, extract_date, name, 'impossible_date', n::VARCHAR
FROM (UNPIVOT csv_read_sales ON sls_order_dt, sls_ship_dt, sls_due_dt INTO NAME name VALUE n)
WHERE n BETWEEN 10000000 AND 99999999 AND try_strptime(n::VARCHAR, '%Y%m%d') IS NULL
UNION ALL
SELECT file_name, line_no, extract_date, 'sls_sales', 'overflow', sls_sales::VARCHAR
FROM csv_read_sales
WHERE abs(sls_quantity::BIGINT * sls_price) > 2147483647
UNION ALL
SELECT file_name, line_no, extract_date, 'sls_price', 'overflow', sls_price::VARCHAR
FROM csv_read_sales
WHERE ifnull(sls_price, 0) <= 0 AND sls_sales = -2147483648 AND sls_quantity = -1
