SELECT sls_ord_num, sls_prd_key, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       sum(copies * ifnull(sls_quantity, 0))::BIGINT AS total_quantity
FROM (SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL)
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
