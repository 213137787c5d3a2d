-- uses: dim_products, fact_sales
SELECT product_key, product_number, product_name, category, count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count, ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
       sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
       ifnull(sum(sales_amount - quantity::BIGINT * cost), 0)::BIGINT AS total_margin,
       if(total_quantity > 0, total_sales / total_quantity, NULL) AS avg_unit_price, max(order_date) AS last_order_date
FROM dim_products LEFT JOIN fact_sales USING (product_key)
GROUP BY product_key, product_number, product_name, category
