-- uses: declared_columns, delivered_sources, loadable_extracts
SELECT table_name,
       max(extract_date) FILTER (newness = 2) AS extract_after_stop,
       coalesce(max(data_lines) FILTER (newness = 2), 0) AS rows_after_stop,
       max(extract_date) FILTER (newness = 1) AS extract_after_restart,
       coalesce(max(data_lines) FILTER (newness = 1), 0) AS rows_after_restart
FROM (SELECT DISTINCT source_table AS table_name FROM declared_columns)
LEFT JOIN (SELECT * FROM delivered_sources JOIN loadable_extracts USING (extract_date)) USING (table_name)
GROUP BY table_name
