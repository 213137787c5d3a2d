-- uses: silver_customers, silver_demographics
WITH RECURSIVE evidence AS (
    SELECT cst_id, [cst_key] AS shared FROM crm_cust_info WHERE cst_id IS NOT NULL AND trim(cst_key, ' ') <> ''
    UNION
    SELECT cst_id, [lower(cst_firstname), lower(cst_lastname), bdate::VARCHAR]
    FROM silver_customers JOIN silver_demographics ON cid = cst_key
    WHERE cst_firstname <> '' AND cst_lastname <> '' AND bdate IS NOT NULL
), links AS (
    SELECT DISTINCT a.cst_id AS reached, b.cst_id AS onward FROM evidence AS a JOIN evidence AS b USING (shared)
), reach (cst_id, reached) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION
    SELECT cst_id, onward FROM reach JOIN links USING (reached)
)
SELECT cst_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
