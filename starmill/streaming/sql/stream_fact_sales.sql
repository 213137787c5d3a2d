-- uses: fact_sales
FROM fact_sales
