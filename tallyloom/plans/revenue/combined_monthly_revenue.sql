-- uses: market_sales
SELECT
    month,
    sum(if(market = 'domestic', amount, 0))::DOUBLE AS domestic_revenue,
    sum(if(market = 'export', amount, 0))::DOUBLE AS export_revenue,
    export_revenue / nullif(sum(amount), 0) AS export_share,
    (sum(sum(amount)) OVER (PARTITION BY year(month) ORDER BY month))::DOUBLE AS year_to_date
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM market_sales WHERE date IS NOT NULL)
GROUP BY month
