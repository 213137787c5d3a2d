-- uses: declared_columns
SELECT *,
       (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 1 AS has_open_quote,
       regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1) AS fields
FROM extract_lines
JOIN (SELECT DISTINCT source_table, column_count FROM declared_columns) USING (source_table)
WHERE line_no <> 1
