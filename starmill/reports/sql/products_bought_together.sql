WITH members AS (
    SELECT sls_ord_num, sls_prd_key AS product, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    GROUP BY sls_ord_num, sls_prd_key
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT sls_ord_num) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a JOIN members AS b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
