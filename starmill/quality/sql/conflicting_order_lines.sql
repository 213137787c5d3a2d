SELECT sls_ord_num, count(*) AS line_count, count(DISTINCT sls_cust_id) > 1 AS customers_differ,
       count(DISTINCT sls_order_dt) > 1 AS dates_differ
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING customers_differ OR dates_differ
