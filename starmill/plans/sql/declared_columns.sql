SELECT source_table, column_position::INT AS column_position, column_name,
       CASE WHEN column_name IN ('cst_id', 'prd_id', 'sls_cust_id') THEN 'bigint'
            WHEN column_name IN ('cst_create_date', 'prd_start_dt', 'prd_end_dt', 'bdate') THEN 'date'
            WHEN source_table = 'crm_sales_details' AND column_position > 3 THEN 'int'
            ELSE 'varchar(50)' END AS declared_type,
       len(names) AS column_count
FROM (VALUES
    ('crm_cust_info', ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
                       'cst_create_date']),
    ('crm_prd_info', ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt']),
    ('crm_sales_details', ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
                           'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price']),
    ('erp_cust_az12', ['cid', 'bdate', 'gen']),
    ('erp_loc_a101', ['cid', 'cntry']),
    ('erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'])
) AS sources (source_table, names), unnest(names) WITH ORDINALITY AS listed (column_name, column_position)
