SELECT prd_id, prd_key, prd_cost,
       if(regexp_full_match(prd_cost, '[\s\v]*[+-]?\d+[\s\v]*'), try_cast(prd_cost AS INT), NULL) AS cost
FROM crm_prd_info
WHERE (cost >= 0) IS NOT TRUE
