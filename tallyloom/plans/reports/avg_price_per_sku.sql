-- uses: channel_prices
SELECT sku, avg(price) AS avg_price FROM channel_prices GROUP BY sku
