SELECT row_number() OVER (ORDER BY sls_sales, sls_quantity, sls_price) AS sort_position,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details
WHERE (sls_quantity > 0 AND sls_price > 0 AND sls_quantity::BIGINT * sls_price = sls_sales) IS NOT TRUE
GROUP BY sls_sales, sls_quantity, sls_price
