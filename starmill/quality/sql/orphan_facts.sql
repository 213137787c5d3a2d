-- uses: fact_sales
SELECT *, customer_key IS NULL AS missing_customer, product_key IS NULL AS missing_product
FROM fact_sales
WHERE missing_customer OR missing_product
