-- uses: cleansable_sales, cleansable_products
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, prd_id, prd_start_dt, prd_cost AS unit_cost,
       sls_sales - prd_cost::BIGINT * sls_quantity AS margin
FROM cleansable_sales
ASOF LEFT JOIN (
    FROM cleansable_products
    QUALIFY row_number() OVER (PARTITION BY prd_key, prd_start_dt ORDER BY prd_id DESC NULLS LAST, prd_cost DESC) = 1
) ON sls_prd_key = prd_key AND sls_order_dt >= prd_start_dt
