-- uses: clean_sales, clean_international_sales
SELECT 'domestic' AS market, date, style, sku, qty, amount, NULL AS customer FROM clean_sales
UNION ALL
SELECT 'export', date, style, sku, pieces, gross_amount, customer FROM clean_international_sales
