SELECT prd_id, prd_key, prd_start_dt,
       lead(prd_start_dt - 1) OVER (PARTITION BY prd_key ORDER BY place) AS end_by_end_order,
       lead(prd_start_dt - 1) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, place) AS end_by_start_order,
       end_by_end_order IS DISTINCT FROM end_by_start_order AS differs
FROM (
    SELECT *, row_number() OVER succession AS place
    FROM crm_prd_info
    WINDOW succession AS (PARTITION BY prd_key ORDER BY prd_end_dt, prd_id, prd_nm, prd_cost, prd_line, prd_start_dt)
)
