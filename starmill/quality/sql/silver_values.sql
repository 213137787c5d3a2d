-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations, silver_categories
SELECT * FROM (SELECT 'crm_cust_info' AS table_name, COLUMNS(*)::VARCHAR FROM silver_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'crm_prd_info' AS table_name, COLUMNS(*)::VARCHAR FROM silver_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'crm_sales_details' AS table_name, COLUMNS(*)::VARCHAR FROM silver_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_cust_az12' AS table_name, COLUMNS(*)::VARCHAR FROM silver_demographics)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_loc_a101' AS table_name, COLUMNS(*)::VARCHAR FROM silver_locations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM (SELECT 'erp_px_cat_g1v2' AS table_name, COLUMNS(*)::VARCHAR FROM silver_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
