-- uses: silver_customers, silver_demographics, silver_locations
SELECT *, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM silver_customers
LEFT JOIN (SELECT cid AS cst_key, bdate, gen FROM silver_demographics) USING (cst_key)
LEFT JOIN (SELECT cid AS cst_key, cntry FROM silver_locations) USING (cst_key)
