-- uses: raw_values, declared_columns
SELECT source_table AS table_name, d.column_name, count(r.table_name) AS row_count,
       row_count - count(raw_value) AS null_count, count(*) FILTER (trim(raw_value, ' ') = '') AS blank_count,
       count(DISTINCT raw_value) AS distinct_count,
       if(declared_type LIKE '%int', min(try_cast(raw_value AS BIGINT))::VARCHAR, min(raw_value)) AS min_value,
       if(declared_type LIKE '%int', max(try_cast(raw_value AS BIGINT))::VARCHAR, max(raw_value)) AS max_value
FROM declared_columns AS d
LEFT JOIN raw_values AS r ON r.table_name = source_table AND r.column_name = d.column_name
GROUP BY source_table, d.column_name, declared_type
