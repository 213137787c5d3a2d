-- uses: fact_sales
SELECT count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count, count(DISTINCT product_key) AS product_count,
       ifnull(sum(sales_amount), 0)::BIGINT AS total_sales, ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
       avg(price) AS avg_price, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales
