-- uses: code_labels
SELECT regexp_replace(cid, '^NAS', '') AS cid, if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       ifnull(label, 'n/a') AS gen, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
LEFT JOIN code_labels ON column_name = 'gen' AND code = upper(trim(gen, ' '))
