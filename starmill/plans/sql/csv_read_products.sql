-- uses: typed_lines
SELECT file_name, line_no, extract_date,
       try_cast(v[1] AS BIGINT) AS prd_id,
       v[2] AS prd_key,
       v[3] AS prd_nm,
       v[4] AS prd_cost,
       v[5] AS prd_line,
       try_cast(v[6] AS DATE) AS prd_start_dt,
       try_cast(v[7] AS DATE) AS prd_end_dt
FROM typed_lines
WHERE source_table = 'crm_prd_info'
