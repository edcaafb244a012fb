-- uses: clean_sales, clean_international_sales, channel_prices
WITH home AS (
    SELECT sku, sum(amount)::DOUBLE AS domestic_revenue FROM clean_sales GROUP BY sku
),
abroad AS (
    SELECT sku, sum(gross_amount)::DOUBLE AS export_revenue
    FROM clean_international_sales
    GROUP BY sku
),
listed AS (
    SELECT sku, count(DISTINCT row_no) AS n, min(price) AS lowest_price, max(price) AS highest_price
    FROM channel_prices
    GROUP BY sku
)
SELECT
    sku, domestic_revenue, export_revenue, coalesce(n, 0) AS price_rows, lowest_price, highest_price
FROM home FULL JOIN abroad USING (sku) FULL JOIN listed USING (sku)
WHERE sku <> 'Unknown'
