-- uses: declared_columns, csv_rejected_lines
SELECT e.extract_date, t.table_name,
       count(l.line_no) > 0 AS is_delivered,
       count(*) FILTER (l.line_no <> 1) AS data_lines,
       count(r.reason) AS bad_lines
FROM (SELECT DISTINCT extract_date FROM extract_lines) AS e
CROSS JOIN (SELECT DISTINCT source_table AS table_name FROM declared_columns) AS t
LEFT JOIN extract_lines AS l ON l.extract_date = e.extract_date AND l.source_table = t.table_name
LEFT JOIN csv_rejected_lines AS r ON r.file_name = l.file_name AND r.line_no = l.line_no
GROUP BY ALL
