-- uses: clean_sales
SELECT sku, sum(amount)::DOUBLE AS total_gross, count(*) AS orders
FROM clean_sales
GROUP BY sku
QUALIFY row_number() OVER (ORDER BY sum(amount) DESC, sku) <= 10
