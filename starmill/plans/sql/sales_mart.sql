-- uses: fact_sales, dim_customers, dim_products
SELECT fact_sales.*, customer_id, first_name, last_name, country, marital_status, gender, birthdate,
       product_number, product_name, category, subcategory, product_line, cost, year(order_date)::INT AS order_year
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
