SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', cst_id FROM crm_cust_info UNION ALL SELECT 'crm_prd_info', prd_id FROM crm_prd_info
) AS ids (table_name, key_value)
GROUP BY ALL
HAVING count(key_value) <> 1
