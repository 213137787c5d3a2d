-- uses: customers_by_extract, loadable_extracts
SELECT COLUMNS('^cst_.*'), extract_date::TIMESTAMP AS dwh_create_date
FROM customers_by_extract JOIN loadable_extracts USING (extract_date)
