SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT 'crm_cust_info', count(*), count(DISTINCT cst_id) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*), count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*), count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*), count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*), count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*), count(*) FROM erp_px_cat_g1v2
) AS counts (table_name, rows_read, rows_loaded)
