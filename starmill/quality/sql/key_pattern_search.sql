-- uses: silver_customers
SELECT search_name, key_value, count(*) AS row_count
FROM (
    SELECT 'erp_prefix', cid FROM erp_cust_az12 WHERE starts_with(cid, 'NAS')
    UNION ALL SELECT 'erp_suffix', cid FROM erp_cust_az12 WHERE ends_with(cid, 'QV00001000000')
    UNION ALL SELECT 'crm_infix', cst_key FROM silver_customers WHERE contains(cst_key, 'NAS')
) AS found (search_name, key_value)
GROUP BY ALL
