-- uses: loadable_extracts, silver_blocking_values, csv_read_sales
-- The nth copy of a line dates from the first of the unbroken run of extracts, up to the newest, that have it.
WITH taken AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS age
    FROM loadable_extracts ANTI JOIN silver_blocking_values USING (extract_date)
), lines AS (
    SELECT extract_date, age, {
        sls_ord_num: sls_ord_num, sls_prd_key: sls_prd_key, sls_cust_id: sls_cust_id,
        sls_order_dt: days[1], sls_ship_dt: days[2], sls_due_dt: days[3],
        sls_sales: coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL))::INT,
        sls_quantity: sls_quantity,
        sls_price: if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0))::INT} AS line
    FROM (SELECT *, [if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
                     FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days FROM csv_read_sales)
    JOIN taken USING (extract_date)
), unbroken AS (
    FROM (SELECT *, row_number() OVER (PARTITION BY line, age) AS nth FROM lines)
    QUALIFY age = row_number() OVER (PARTITION BY line, nth ORDER BY age)
)
SELECT line.*, dwh_create_date
FROM (SELECT line, min(extract_date)::TIMESTAMP AS dwh_create_date FROM unbroken GROUP BY line, nth)
