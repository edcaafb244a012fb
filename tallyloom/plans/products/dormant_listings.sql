-- uses: market_sales, channel_prices
SELECT
    sku,
    lowest_price,
    max(date) AS last_sold,
    coalesce(sum(qty), 0)::BIGINT AS units_sold,
    (DATE '2023-01-01' - last_sold)::INTEGER AS days_idle
FROM (SELECT sku, min(price) AS lowest_price FROM channel_prices WHERE price > 0 GROUP BY sku)
LEFT JOIN (SELECT * FROM market_sales WHERE qty > 0 AND date < DATE '2023-01-01') USING (sku)
WHERE sku <> 'Unknown'
GROUP BY sku, lowest_price
HAVING coalesce(days_idle > 90, true)
