SELECT *,
       coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS new_sales,
       if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS new_price,
       [if(n BETWEEN 10000000 AND 99999999, n::VARCHAR, NULL)
        FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS digits,
       [try_strptime(d, '%Y%m%d')::DATE FOR d IN digits] AS dates
FROM crm_sales_details
