-- uses: raw_values, code_labels
SELECT r.column_name, raw_value,
       coalesce(label, if(r.column_name = 'cntry', nullif(trim(raw_value, ' '), ''), NULL), 'n/a') AS standard_value,
       count(*) AS row_count
FROM raw_values AS r
LEFT JOIN code_labels AS c ON c.column_name = r.column_name AND code = upper(trim(raw_value, ' '))
WHERE r.column_name IN (SELECT column_name FROM code_labels)
GROUP BY ALL
