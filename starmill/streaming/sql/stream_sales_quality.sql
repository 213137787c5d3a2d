SELECT check_name, rows_checked, violations
FROM (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (regexp_matches(sls_ord_num, '^ | $')) AS untrimmed_order_number,
           count(*) FILTER (least(sls_order_dt, sls_ship_dt, sls_due_dt) < 19900101
                            OR greatest(sls_order_dt, sls_ship_dt, sls_due_dt) > 20500101) AS invalid_date,
           count(*) FILTER (sls_order_dt > least(sls_ship_dt, sls_due_dt)) AS out_of_sequence,
           count(*) FILTER ((sls_quantity > 0 AND sls_price > 0 AND sls_quantity::BIGINT * sls_price = sls_sales)
                            IS NOT TRUE) AS inconsistent_amount
    FROM crm_sales_details
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))
