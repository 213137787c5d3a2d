-- uses: split_product_keys
FROM split_product_keys WHERE cat_id <> ALL (SELECT id FROM erp_px_cat_g1v2)
