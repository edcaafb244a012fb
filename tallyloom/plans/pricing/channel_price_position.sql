-- uses: channel_prices
WITH compared AS (
    SELECT
        category,
        channel,
        price = min(price) OVER price_row AS cheapest,
        price = max(price) OVER price_row AS dearest,
        price / avg(price) OVER price_row AS level
    FROM channel_prices
    WHERE price > 0
    WINDOW price_row AS (PARTITION BY row_no)
    QUALIFY count(*) OVER price_row >= 2
)
SELECT
    category,
    channel,
    count(*) AS priced_rows,
    count(*) FILTER (cheapest) AS cheapest_rows,
    count(*) FILTER (dearest) AS dearest_rows,
    avg(level) AS price_index
FROM compared
GROUP BY ALL
