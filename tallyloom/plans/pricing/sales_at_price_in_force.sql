-- uses: reportable_sales, daily_prices
SELECT
    line_id,
    sales.sku,
    date,
    qty,
    amount,
    effective_date AS price_date,
    amazon_mrp AS list_price,
    CASE WHEN qty > 0 AND amazon_mrp > 0 THEN amount / (qty::BIGINT * amazon_mrp) END AS paid_ratio
FROM reportable_sales AS sales
ASOF LEFT JOIN (SELECT * FROM daily_prices WHERE sku <> 'Unknown') AS revised
    ON sales.sku = revised.sku AND date >= effective_date
