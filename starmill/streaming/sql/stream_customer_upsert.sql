-- uses: silver_customers
SELECT * EXCLUDE dwh_create_date FROM silver_customers
