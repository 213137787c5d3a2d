-- uses: loadable_extracts, silver_blocking_values
SELECT max(extract_date) AS extract_date FROM loadable_extracts ANTI JOIN silver_blocking_values USING (extract_date)
