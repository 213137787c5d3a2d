-- uses: split_lines, declared_columns
SELECT file_name, line_no, extract_date, l.source_table, column_name, column_position, declared_type,
       CASE WHEN field <> '' THEN replace(regexp_replace(field, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') END AS text,
       CASE WHEN regexp_full_match(text, ' *\d\d/\d\d/\d{4} *') THEN try_strptime(trim(text, ' '), '%d/%m/%Y')
            WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') THEN try_strptime(trim(text, ' '), '%Y-%m-%d')
       END::DATE AS as_date,
       CASE WHEN declared_type = 'date' THEN CASE WHEN year(as_date) > 0 THEN as_date::VARCHAR END
            WHEN declared_type = 'varchar(50)' THEN CASE WHEN length(text) <= 50 THEN text END
            WHEN NOT regexp_full_match(text, ' *[+-]?\d+ *') THEN NULL
            WHEN declared_type = 'int' THEN try_cast(text AS INT)::VARCHAR
            ELSE try_cast(text AS BIGINT)::VARCHAR END AS value,
       text IS NOT NULL AND value IS NULL AS is_misfit
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
      FROM split_lines WHERE NOT has_open_quote AND len(fields) = column_count) AS l
JOIN declared_columns AS d ON d.source_table = l.source_table AND d.column_position = l.place
