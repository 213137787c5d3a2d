-- uses: cleansable_sales
SELECT sls_order_dt AS order_date, sls_prd_key AS product_number, count(*) AS line_count,
       sum(ifnull(sls_sales, 0))::BIGINT AS total_sales, sum(ifnull(sls_quantity, 0))::BIGINT AS total_quantity
FROM cleansable_sales
GROUP BY ALL
