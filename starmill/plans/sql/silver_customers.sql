-- uses: customer_version_ranks, code_labels
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(status.label, 'n/a') AS cst_marital_status, coalesce(gender.label, 'n/a') AS cst_gndr,
       cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM customer_version_ranks
LEFT JOIN code_labels AS status
  ON (status.column_name, status.code) = ('cst_marital_status', upper(trim(cst_marital_status, ' ')))
LEFT JOIN code_labels AS gender ON (gender.column_name, gender.code) = ('cst_gndr', upper(trim(cst_gndr, ' ')))
WHERE flag_last = 1 AND cst_id IS NOT NULL
