-- uses: code_labels
SELECT translate(cid, '-', '') AS cid, coalesce(label, nullif(trim(cntry, ' '), ''), 'n/a') AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
LEFT JOIN code_labels ON column_name = 'cntry' AND code = upper(trim(cntry, ' '))
