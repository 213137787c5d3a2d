-- uses: sales_mart
SELECT snapshot_date, category, count(*) AS open_lines, count(DISTINCT order_number) AS open_orders,
       sum(ifnull(sales_amount, 0))::BIGINT AS open_sales, (snapshot_date - min(order_date))::INT AS oldest_days
FROM (SELECT category, order_number, order_date, sales_amount,
             order_date + unnest(range(least(ship_date, DATE '2025-01-02') - order_date))::INT AS snapshot_date
      FROM sales_mart
      WHERE order_date >= DATE '1990-01-01' AND ship_date <= DATE '2050-01-01')
GROUP BY snapshot_date, category
