-- uses: fact_sales
WITH years AS (
    SELECT product_key, year(order_date)::INT AS order_year, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT y.*, avg(y.total_sales) OVER (PARTITION BY y.product_key) AS avg_yearly_sales,
       earlier.total_sales AS previous_year_sales,
       ['down', 'flat', 'up'][sign(y.total_sales - earlier.total_sales) + 2] AS trend
FROM years AS y
LEFT JOIN years AS earlier ON earlier.product_key = y.product_key AND earlier.order_year = y.order_year - 1
