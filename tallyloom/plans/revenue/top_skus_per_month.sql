-- uses: market_sales
SELECT
    market,
    month,
    (row_number() OVER (PARTITION BY market, month ORDER BY sum(amount) DESC, sku))::INT AS place,
    sku,
    sum(amount)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM market_sales WHERE date IS NOT NULL)
WHERE market = 'domestic' OR sku <> 'Unknown'
GROUP BY market, month, sku
QUALIFY place <= 10
