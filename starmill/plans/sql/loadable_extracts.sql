-- uses: delivered_sources
SELECT extract_date, row_number() OVER (ORDER BY extract_date DESC) AS newness
FROM delivered_sources
GROUP BY extract_date
HAVING bool_and(is_delivered AND bad_lines = 0)
