SELECT sls_ord_num, sls_prd_key, column_name, nullif(n, 0) AS raw_value
FROM (UNPIVOT crm_sales_details ON sls_order_dt, sls_ship_dt, sls_due_dt INTO NAME column_name VALUE n)
WHERE n NOT BETWEEN 19900101 AND 20500101
