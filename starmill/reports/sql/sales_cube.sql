-- uses: sales_mart
SELECT grouping(order_year, country, category)::INT AS rollup_level, order_year, country, category,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
       sum(ifnull(sales_amount, 0)) / (SELECT nullif(sum(sales_amount), 0) FROM sales_mart) AS sales_share
FROM sales_mart
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
