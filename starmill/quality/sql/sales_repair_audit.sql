-- uses: repaired_sales
SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_sales AS old_sales, new_sales, sls_price AS old_price, new_price,
       (new_sales > 0 AND new_price > 0 AND sls_quantity > 0 AND new_sales = sls_quantity * new_price) IS TRUE
           AS is_consistent
FROM repaired_sales
WHERE new_sales IS DISTINCT FROM sls_sales OR new_price IS DISTINCT FROM sls_price
