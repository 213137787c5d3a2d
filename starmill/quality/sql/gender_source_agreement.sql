-- uses: matched_customer_sources
SELECT (row_number() OVER (ORDER BY cst_gndr, gen))::INT AS sort_position, cst_gndr AS crm_gender, gen AS erp_gender,
       gender AS resolved_gender, count(*) AS row_count
FROM matched_customer_sources
GROUP BY cst_gndr, gen, gender
