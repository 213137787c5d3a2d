FROM crm_sales_details WHERE sls_cust_id <> ALL (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
