-- uses: dim_customers, fact_sales
SELECT customer_key, customer_id, country, count(DISTINCT order_number) AS order_count,
       count(DISTINCT product_key) AS product_count, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
       ifnull(sum(quantity), 0)::BIGINT AS total_quantity, total_sales / nullif(order_count, 0) AS avg_order_value,
       min(order_date) FILTER (order_date <= DATE '2025-01-01') AS first_order_date,
       max(order_date) FILTER (order_date <= DATE '2025-01-01') AS last_order_date,
       (DATE '2025-01-01' - last_order_date)::INT AS recency_days
FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country
