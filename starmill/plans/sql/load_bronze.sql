-- uses: delivered_sources, loadable_extracts
SELECT d.extract_date, d.table_name,
       CASE WHEN d.extract_date = loaded.extract_date THEN 'loaded' ELSE 'refused' END AS status,
       d.data_lines, d.bad_lines, coalesce(loaded.data_lines, 0) AS rows_after
FROM delivered_sources AS d
ASOF LEFT JOIN (SELECT * FROM delivered_sources JOIN loadable_extracts USING (extract_date)) AS loaded
  ON d.table_name = loaded.table_name AND d.extract_date >= loaded.extract_date
