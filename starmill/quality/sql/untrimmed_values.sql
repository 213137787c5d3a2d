-- uses: raw_values
SELECT table_name, column_name, raw_value, trim(raw_value, ' ') AS trimmed_value
FROM raw_values
WHERE column_name IN ('cst_firstname', 'cst_lastname', 'cst_gndr', 'prd_nm', 'sls_ord_num')
  AND (raw_value LIKE ' %' OR raw_value LIKE '% ')
