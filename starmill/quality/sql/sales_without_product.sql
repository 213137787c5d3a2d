-- uses: split_product_keys
FROM crm_sales_details WHERE sls_prd_key <> ALL (SELECT product_number FROM split_product_keys)
