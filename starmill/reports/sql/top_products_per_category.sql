-- uses: sales_mart
SELECT country, category,
       (row_number() OVER (PARTITION BY country, category ORDER BY total_sales DESC, product_key))::INT AS sales_rank,
       product_key, product_number, product_name, total_sales
FROM (
    SELECT country, category, product_key, product_number, product_name,
           sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM sales_mart WHERE product_key IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
