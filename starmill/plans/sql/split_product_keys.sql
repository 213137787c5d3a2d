SELECT prd_id, prd_key, translate(left(prd_key, 5), '-', '_') AS cat_id, prd_key[7:] AS product_number,
       * EXCLUDE (prd_id, prd_key)
FROM crm_prd_info
