-- The summary of the star schema without its surrogate key.
-- uses: market_sales
SELECT
    market,
    sku,
    style,
    count(*) AS fact_rows,
    sum(amount)::DOUBLE AS revenue,
    count(DISTINCT customer) AS customers,
    min(date) AS first_date,
    max(date) AS last_date
FROM market_sales
GROUP BY ALL
