-- uses: typed_lines, newest_extract
SELECT v[1] AS id, v[2] AS cat, v[3] AS subcat, v[4] AS maintenance
FROM typed_lines SEMI JOIN newest_extract USING (extract_date)
WHERE source_table = 'erp_px_cat_g1v2'
