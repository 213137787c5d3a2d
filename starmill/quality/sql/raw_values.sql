SELECT * FROM (SELECT 'crm_cust_info' AS table_name, COLUMNS(*)::VARCHAR FROM crm_cust_info)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'crm_prd_info' AS table_name, COLUMNS(*)::VARCHAR FROM crm_prd_info)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'crm_sales_details' AS table_name, COLUMNS(*)::VARCHAR FROM crm_sales_details)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_cust_az12' AS table_name, COLUMNS(*)::VARCHAR FROM erp_cust_az12)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_loc_a101' AS table_name, COLUMNS(*)::VARCHAR FROM erp_loc_a101)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_px_cat_g1v2' AS table_name, COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
