-- uses: cleansable_sales
FROM cleansable_sales
