-- uses: cleansable_products
WITH RECURSIVE members AS (
    SELECT DISTINCT sls_ord_num, cat_id
    FROM crm_sales_details JOIN cleansable_products ON prd_key = sls_prd_key
    WHERE sls_ord_num IS NOT NULL AND prd_end_dt IS NULL
), baskets AS (
    SELECT count(DISTINCT sls_ord_num) AS n FROM members
), sets AS (
    SELECT sls_ord_num, [cat_id] AS ids, count(*) OVER (PARTITION BY cat_id) AS order_count FROM members
    UNION ALL
    SELECT sls_ord_num, list_append(ids, cat_id), count(*) OVER (PARTITION BY ids, cat_id)
    FROM sets JOIN members USING (sls_ord_num), baskets
    WHERE cat_id > ids[-1] AND order_count >= 5 AND order_count * 200 >= n
)
SELECT DISTINCT array_to_string(ids, ',') AS category_ids, len(ids)::INT AS set_size, order_count,
       order_count / n AS support
FROM sets, baskets
WHERE order_count >= 5 AND order_count * 200 >= n
