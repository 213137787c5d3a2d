-- uses: split_product_keys, code_labels
SELECT prd_id, cat_id, product_number AS prd_key, prd_nm, ifnull(try_cast(p.prd_cost AS INT), 0) AS prd_cost,
       ifnull(label, 'n/a') AS prd_line, prd_start_dt, lead(prd_start_dt - 1) OVER succession AS prd_end_dt
FROM split_product_keys AS p
LEFT JOIN code_labels ON column_name = 'prd_line' AND code = upper(trim(p.prd_line, ' '))
WHERE p.prd_cost IS NULL
   OR regexp_full_match(p.prd_cost, '[\s\v]*[+-]?\d+[\s\v]*') AND try_cast(p.prd_cost AS INT) IS NOT NULL
WINDOW succession AS (
    PARTITION BY p.prd_key ORDER BY p.prd_end_dt, prd_id, prd_nm, p.prd_cost, p.prd_line, prd_start_dt)
