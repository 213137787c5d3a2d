-- uses: dim_products, fact_sales
WITH totals AS (
    SELECT product_key, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM dim_products LEFT JOIN fact_sales USING (product_key) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(total_sales) OVER best AS so_far,
           sum(total_sales) OVER () AS in_all
    FROM totals WINDOW best AS (ORDER BY total_sales DESC, product_key)
)
SELECT product_key, total_sales, sales_rank, so_far / nullif(in_all, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - total_sales) < 80 * in_all THEN 'A'
            WHEN 100 * (so_far - total_sales) < 95 * in_all THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
