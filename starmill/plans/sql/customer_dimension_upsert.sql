-- uses: customers_by_extract, loadable_extracts
WITH sightings AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date::VARCHAR] AS details
    FROM customers_by_extract JOIN loadable_extracts USING (extract_date)
), changes AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY cst_id ORDER BY extract_date) AS is_change
    FROM sightings
), latest AS (
    SELECT COLUMNS('^cst_.*'), min(extract_date) OVER id AS first_seen, extract_date AS last_seen,
           max(if(is_change, extract_date, NULL)) OVER id AS changed_on, newness = 1 AS is_present
    FROM changes
    WINDOW id AS (PARTITION BY cst_id)
    QUALIFY extract_date = max(extract_date) OVER id
)
SELECT row_number() OVER (ORDER BY first_seen, cst_id) AS customer_key, * FROM latest
