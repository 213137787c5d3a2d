-- uses: typed_lines, newest_extract
SELECT v[1] AS cid, try_cast(v[2] AS DATE) AS bdate, v[3] AS gen
FROM typed_lines SEMI JOIN newest_extract USING (extract_date)
WHERE source_table = 'erp_cust_az12'
