FROM crm_sales_details WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
