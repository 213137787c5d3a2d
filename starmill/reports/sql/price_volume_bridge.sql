-- uses: sales_mart, dim_products
WITH years AS (
    SELECT product_key, order_year, sum(sales_amount) AS s, sum(quantity) AS q
    FROM sales_mart
    WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
      AND order_date BETWEEN DATE '1990-01-01' AND DATE '2050-01-01'
    GROUP BY ALL
)
SELECT order_year, category, ifnull(sum(s), 0)::BIGINT AS total_sales, ifnull(sum(s0), 0)::BIGINT AS previous_sales,
       sum(if(s0 IS NULL, s, 0))::BIGINT AS new_sales, sum(if(s IS NULL, s0, 0))::BIGINT AS lost_sales,
       ifnull(sum((q - q0) * (s0 / q0)), 0) AS volume_effect, ifnull(sum((s / q - s0 / q0) * q), 0) AS price_effect
FROM years
FULL JOIN (SELECT product_key, order_year + 1 AS order_year, s AS s0, q AS q0 FROM years) USING (product_key, order_year)
JOIN dim_products USING (product_key)
WHERE order_year > (SELECT min(order_year) FROM years) AND order_year <= (SELECT max(order_year) FROM years)
GROUP BY ALL
