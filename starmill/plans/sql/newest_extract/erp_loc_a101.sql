-- uses: typed_lines, newest_extract
SELECT v[1] AS cid, v[2] AS cntry
FROM typed_lines SEMI JOIN newest_extract USING (extract_date)
WHERE source_table = 'erp_loc_a101'
