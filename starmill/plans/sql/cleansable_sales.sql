-- uses: repaired_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, dates[1] AS sls_order_dt, dates[2] AS sls_ship_dt, dates[3] AS sls_due_dt,
       new_sales::INT AS sls_sales, sls_quantity, new_price::INT AS sls_price
FROM repaired_sales
WHERE list_count(dates) = list_count(digits) AND greatest(new_sales, new_price, 0) <= 2147483647
