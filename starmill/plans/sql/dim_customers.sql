-- uses: matched_customer_sources
SELECT row_number() OVER (ORDER BY customer_id, country, gender, birthdate) AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status, gender, bdate, cst_create_date
    FROM matched_customer_sources
) AS described (customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
                create_date)
