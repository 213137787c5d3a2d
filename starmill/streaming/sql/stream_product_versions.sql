-- uses: cleansable_products
FROM cleansable_products
