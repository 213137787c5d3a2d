-- uses: fact_sales
WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date BETWEEN DATE '1990-01-01' AND DATE '2050-01-01'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention,
       sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
