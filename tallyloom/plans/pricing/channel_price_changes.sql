-- uses: daily_prices, channels
SELECT
    date_trunc('month', effective_date)::DATE AS month,
    channel,
    count(*) FILTER (prices[place] > previous[place]) AS rises,
    count(*) FILTER (prices[place] < previous[place]) AS cuts,
    count(*) FILTER (previous[place] IS NULL) AS listed,
    count(*) FILTER (prices[place] IS NULL) AS delisted,
    avg(abs(prices[place] - previous[place])) AS mean_step
FROM daily_prices, channels
WHERE previous IS NOT NULL AND prices[place] IS DISTINCT FROM previous[place]
GROUP BY 1, 2
