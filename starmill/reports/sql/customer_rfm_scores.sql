-- uses: fact_sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_key, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS order_count, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date <= DATE '2025-01-01' GROUP BY ALL
)
