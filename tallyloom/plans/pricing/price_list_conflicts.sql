-- uses: channel_prices
SELECT
    sku,
    channel,
    count(DISTINCT price) AS price_count,
    min(price) AS lowest_price,
    max(price) AS highest_price
FROM channel_prices
WHERE sku IS NOT NULL
GROUP BY sku, channel
HAVING price_count > 1
