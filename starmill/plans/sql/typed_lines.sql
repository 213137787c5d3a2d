-- uses: checked_fields
SELECT file_name, line_no, extract_date, source_table, list(value ORDER BY column_position) AS v
FROM checked_fields
GROUP BY ALL
HAVING NOT bool_or(is_misfit)
