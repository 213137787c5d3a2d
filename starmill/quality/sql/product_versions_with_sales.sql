-- uses: split_product_keys
FROM split_product_keys SEMI JOIN crm_sales_details ON product_number = sls_prd_key
