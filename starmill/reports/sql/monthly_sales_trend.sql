-- uses: fact_sales
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       (SELECT sum(total_sales) FROM months WHERE order_month <= m.order_month)::BIGINT AS running_sales,
       (SELECT sum(total_sales) / 3 FROM months WHERE date_diff('month', order_month, m.order_month) BETWEEN 0 AND 2)
           AS moving_avg_sales,
       (SELECT (m.total_sales - total_sales) / nullif(total_sales, 0) FROM months
        WHERE date_diff('month', order_month, m.order_month) = 12) AS yearly_growth
FROM months AS m
