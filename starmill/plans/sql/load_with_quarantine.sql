-- uses: delivered_sources, silver_blocking_values, typed_lines
WITH loadable AS (
    SELECT extract_date, source_table AS table_name, v, is_blocked,
           CASE WHEN is_blocked THEN 0
                WHEN source_table = 'crm_prd_info' THEN v[4]::INT
                WHEN source_table = 'crm_sales_details'
                THEN coalesce(abs(v[8]::BIGINT * v[9]::INT), greatest(v[7]::INT, 0)) END AS amount
    FROM typed_lines
    LEFT JOIN (SELECT DISTINCT file_name, line_no, true AS is_blocked FROM silver_blocking_values)
        USING (file_name, line_no)
), totals AS (
    SELECT extract_date, table_name, count(*) FILTER (is_blocked) AS blocked,
           if(table_name = 'crm_cust_info', count(DISTINCT v[1]), count(*) - blocked) AS kept, sum(amount) AS amount
    FROM loadable
    GROUP BY extract_date, table_name
)
SELECT extract_date, table_name, data_lines, bad_lines AS rejected_lines, coalesce(blocked, 0) AS blocked_lines,
       coalesce(kept, 0) AS silver_rows, coalesce(amount, 0)::BIGINT AS silver_total
FROM delivered_sources LEFT JOIN totals USING (extract_date, table_name)
WHERE is_delivered
