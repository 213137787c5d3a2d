-- uses: csv_read_products, newest_extract
SELECT * EXCLUDE (file_name, line_no, extract_date)
FROM csv_read_products SEMI JOIN newest_extract USING (extract_date)
