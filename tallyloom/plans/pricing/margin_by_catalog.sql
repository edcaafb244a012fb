-- uses: market_sales, clean_pricing
WITH costs AS (
    SELECT sku, catalog, tp
    FROM clean_pricing
    WHERE tp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY tp DESC, catalog NULLS LAST) = 1
)
SELECT
    market,
    catalog,
    sum(qty)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue,
    sum(qty::BIGINT * tp)::DOUBLE AS cost,
    (sum(amount) - sum(qty::BIGINT * tp)::DECIMAL(34, 0))::DOUBLE AS margin
FROM market_sales JOIN costs USING (sku)
WHERE qty > 0 AND sku <> 'Unknown'
GROUP BY ALL
