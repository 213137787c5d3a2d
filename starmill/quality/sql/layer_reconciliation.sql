-- uses: repaired_sales, fact_sales
WITH lines AS (
    SELECT date_trunc('month', dates[1])::DATE AS order_month, count(*) AS bronze_rows,
           sum(ifnull(sls_sales, 0))::BIGINT AS bronze_amount, sum(ifnull(new_sales, 0))::BIGINT AS silver_amount
    FROM repaired_sales GROUP BY ALL
), facts AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_rows,
           sum(ifnull(sales_amount, 0))::BIGINT AS gold_amount,
           ifnull(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)::BIGINT AS orphan_amount
    FROM fact_sales GROUP BY ALL
)
SELECT order_month, bronze_rows, gold_rows, bronze_amount, silver_amount, gold_amount, orphan_amount
FROM lines JOIN facts ON order_month IS NOT DISTINCT FROM fact_month
