-- uses: clean_sales
SELECT
    sku,
    date,
    sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER one_week)::DOUBLE AS revenue_7d,
    (sum(sum(amount)) OVER four_weeks)::DOUBLE AS revenue_28d,
    (sum(sum(qty)) OVER four_weeks)::BIGINT AS units_28d
FROM clean_sales
WHERE date IS NOT NULL
GROUP BY sku, date
WINDOW
    one_week AS (PARTITION BY sku ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY sku ORDER BY date RANGE INTERVAL 27 DAY PRECEDING)
