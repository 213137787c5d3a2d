-- uses: cleansable_sales, dim_customers, dim_products
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount, quantity, price
FROM cleansable_sales AS lines (order_number, product_number, customer_id, order_date, ship_date, due_date,
                                sales_amount, quantity, price)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_number)
