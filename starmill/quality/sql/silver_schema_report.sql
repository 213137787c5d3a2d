-- uses: declared_columns, silver_values
WITH cleansed_columns AS (
    SELECT source_table AS table_name, column_name,
           column_position + (source_table = 'crm_prd_info' AND column_position > 1)::INT AS column_position,
           CASE WHEN column_name = 'prd_cost' THEN 'int' WHEN column_name LIKE 'sls%dt' THEN 'date'
                ELSE declared_type END AS declared_type
    FROM declared_columns
    UNION ALL SELECT 'crm_prd_info', 'cat_id', 2, 'varchar(50)'
)
SELECT table_name, column_name, column_position, replace(declared_type, 'varchar(50)', 'string') AS stored_type,
       declared_type, count(v.column_name) - count(value) AS null_count,
       count(*) FILTER (length(value) > 50) AS misfit_count
FROM cleansed_columns LEFT JOIN silver_values AS v USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'dwh_create_date', max(column_position) + 1, 'timestamp_ntz', 'timestamp_ntz', 0, 0
FROM cleansed_columns
GROUP BY table_name
