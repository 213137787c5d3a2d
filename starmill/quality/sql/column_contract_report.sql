-- uses: declared_columns, checked_fields
SELECT extract_date, source_table, column_name, d.column_position, d.declared_type, count(line_no) AS checked,
       count(line_no) - count(text) AS null_count, count(*) FILTER (is_misfit) AS misfit_count,
       max(length(text))::INT AS max_length
FROM (SELECT DISTINCT extract_date, source_table FROM extract_lines)
JOIN declared_columns AS d USING (source_table)
LEFT JOIN checked_fields USING (extract_date, source_table, column_name)
GROUP BY ALL
