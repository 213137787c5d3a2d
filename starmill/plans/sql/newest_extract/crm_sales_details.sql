-- uses: csv_read_sales, newest_extract
SELECT * EXCLUDE (file_name, line_no, extract_date)
FROM csv_read_sales SEMI JOIN newest_extract USING (extract_date)
