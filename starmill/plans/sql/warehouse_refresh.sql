-- uses: crm_cust_info, crm_prd_info, crm_sales_details, erp_cust_az12, erp_loc_a101, erp_px_cat_g1v2, sales_mart
-- The six results in newest_extract/ stand in for the raw tables of the same names.
FROM sales_mart
