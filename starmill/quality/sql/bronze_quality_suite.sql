-- uses: duplicate_or_null_keys, untrimmed_values, null_or_negative_costs, inverted_validity_ranges
-- uses: invalid_sales_dates, out_of_sequence_orders, inconsistent_amounts, future_birthdates
-- uses: products_without_category, sales_without_product, sales_without_customer
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'duplicate_or_null_keys', count(*) FROM duplicate_or_null_keys
    UNION ALL SELECT 'untrimmed_values', count(*) FROM untrimmed_values
    UNION ALL SELECT 'null_or_negative_costs', count(*) FROM null_or_negative_costs
    UNION ALL SELECT 'inverted_validity_ranges', count(*) FROM inverted_validity_ranges
    UNION ALL SELECT 'invalid_sales_dates', count(*) FROM invalid_sales_dates
    UNION ALL SELECT 'out_of_sequence_orders', count(*) FROM out_of_sequence_orders
    UNION ALL SELECT 'inconsistent_amounts', count(*) FROM inconsistent_amounts
    UNION ALL SELECT 'future_birthdates', count(*) FROM future_birthdates
    UNION ALL SELECT 'products_without_category', count(*) FROM products_without_category
    UNION ALL SELECT 'sales_without_product', count(*) FROM sales_without_product
    UNION ALL SELECT 'sales_without_customer', count(*) FROM sales_without_customer
) AS counts (check_name, violations)
