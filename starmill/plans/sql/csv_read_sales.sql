-- uses: typed_lines
SELECT file_name, line_no, extract_date,
       v[1] AS sls_ord_num,
       v[2] AS sls_prd_key,
       try_cast(v[3] AS BIGINT) AS sls_cust_id,
       try_cast(v[4] AS INT) AS sls_order_dt,
       try_cast(v[5] AS INT) AS sls_ship_dt,
       try_cast(v[6] AS INT) AS sls_due_dt,
       try_cast(v[7] AS INT) AS sls_sales,
       try_cast(v[8] AS INT) AS sls_quantity,
       try_cast(v[9] AS INT) AS sls_price
FROM typed_lines
WHERE source_table = 'crm_sales_details'
