SELECT *, row_number() OVER recency AS flag_last
FROM crm_cust_info
WINDOW recency AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr)
