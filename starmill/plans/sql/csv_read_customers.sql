-- uses: typed_lines
SELECT file_name, line_no, extract_date,
       try_cast(v[1] AS BIGINT) AS cst_id,
       v[2] AS cst_key,
       v[3] AS cst_firstname,
       v[4] AS cst_lastname,
       v[5] AS cst_marital_status,
       v[6] AS cst_gndr,
       try_cast(v[7] AS DATE) AS cst_create_date
FROM typed_lines
WHERE source_table = 'crm_cust_info'
