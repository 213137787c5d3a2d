-- uses: typed_lines, delivered_sources, loadable_extracts
WITH copies AS (
    SELECT extract_date, source_table AS table_name, v, count(*) AS n FROM typed_lines GROUP BY ALL
), steps AS (
    SELECT extract_date, table_name, data_lines, lag(extract_date) OVER loads AS previous_date,
           lag(data_lines, 1, 0) OVER loads AS previous_lines
    FROM delivered_sources JOIN loadable_extracts USING (extract_date)
    WINDOW loads AS (PARTITION BY table_name ORDER BY extract_date)
), shared AS (
    SELECT a.extract_date, table_name, b.extract_date AS previous_date, sum(least(a.n, b.n)) AS n
    FROM copies AS a JOIN copies AS b USING (table_name, v)
    GROUP BY ALL
)
SELECT extract_date, table_name, previous_date, coalesce(n, 0)::BIGINT AS kept, data_lines - kept AS added,
       previous_lines - kept AS removed
FROM steps LEFT JOIN shared USING (extract_date, table_name, previous_date)
