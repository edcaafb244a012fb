-- uses: clean_international_sales
SELECT sku, sum(gross_amount)::DOUBLE AS total_gross_amount
FROM clean_international_sales
WHERE sku <> 'Unknown'
GROUP BY sku
QUALIFY row_number() OVER (ORDER BY sum(gross_amount) DESC, sku) <= 10
