-- uses: sales_mart
SELECT order_year, country, count(*) AS line_count, avg(days) AS avg_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (ship_date > due_date) AS shipped_after_due
FROM (SELECT *, (ship_date - order_date)::INT AS days FROM sales_mart)
WHERE DATE '1990-01-01' <= order_date AND order_date <= ship_date AND ship_date <= DATE '2050-01-01'
GROUP BY ALL
