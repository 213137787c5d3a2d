-- uses: raw_values
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM raw_values
WHERE column_name IN ('cst_gndr', 'cst_marital_status', 'cntry', 'id')
GROUP BY ALL
