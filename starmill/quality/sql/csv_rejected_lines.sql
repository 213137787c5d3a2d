-- uses: split_lines, checked_fields
SELECT file_name, line_no, extract_date, source_table, line_text,
       CASE WHEN has_open_quote THEN 'open_quote'
            WHEN len(fields) <> column_count THEN 'field_count'
            WHEN misfit_type = 'varchar(50)' THEN 'too_long'
            WHEN misfit_type = 'date' THEN 'bad_date'
            WHEN misfit_type IS NOT NULL THEN 'bad_integer' END AS reason,
       column_name
FROM split_lines
LEFT JOIN (
    SELECT file_name, line_no, arg_min(declared_type, column_position) AS misfit_type,
           arg_min(column_name, column_position) AS column_name
    FROM checked_fields WHERE is_misfit GROUP BY ALL
) USING (file_name, line_no)
WHERE reason IS NOT NULL
