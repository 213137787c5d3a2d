-- uses: csv_read_sales
FROM csv_read_sales
