-- uses: sales_mart
SELECT gender, marital_status,
       if(order_date >= birthdate,
          (strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 100000 * 10,
          NULL) AS age_decade,
       count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_number) AS order_count,
       sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
FROM sales_mart
GROUP BY ALL
