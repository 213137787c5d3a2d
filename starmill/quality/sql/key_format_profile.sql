-- uses: raw_values
SELECT table_name, column_name,
       raw_value.regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g').regexp_replace('[0-9]', '9', 'g')
           AS key_format,
       count(*) AS row_count, min(raw_value) AS example_value
FROM raw_values
WHERE column_name IN ('cst_key', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'cid', 'id')
GROUP BY ALL
