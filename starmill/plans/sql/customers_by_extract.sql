-- uses: csv_read_customers, code_labels
SELECT extract_date, cst_id, cst_key, trim(c.cst_firstname, ' ') AS cst_firstname,
       trim(c.cst_lastname, ' ') AS cst_lastname, coalesce(status.label, 'n/a') AS cst_marital_status,
       coalesce(gender.label, 'n/a') AS cst_gndr, cst_create_date
FROM csv_read_customers AS c
LEFT JOIN code_labels AS status
  ON (status.column_name, status.code) = ('cst_marital_status', upper(trim(c.cst_marital_status, ' ')))
LEFT JOIN code_labels AS gender ON (gender.column_name, gender.code) = ('cst_gndr', upper(trim(c.cst_gndr, ' ')))
WHERE cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY extract_date, cst_id
    ORDER BY cst_create_date DESC NULLS FIRST,
             cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr)
