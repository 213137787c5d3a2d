-- uses: silver_customers, silver_demographics, silver_locations
SELECT customer_number, count(*) FILTER (origin = 'crm') AS crm_rows,
       count(*) FILTER (origin = 'demographics') AS demographic_rows,
       count(*) FILTER (origin = 'locations') AS location_rows
FROM (
    SELECT 'crm', cst_key FROM silver_customers
    UNION ALL SELECT 'demographics', cid FROM silver_demographics
    UNION ALL SELECT 'locations', cid FROM silver_locations
) AS numbers (origin, customer_number)
WHERE customer_number IS NOT NULL
GROUP BY ALL
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
