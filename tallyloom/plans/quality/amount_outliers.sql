-- Prices are divided in whole ten-thousandths, because DuckDB divides decimals as doubles.
-- uses: reportable_sales
WITH lines AS (
    SELECT
        line_id,
        sku,
        ((amount::DECIMAL(28, 4) * 20000)::HUGEINT + qty) // (2 * qty::HUGEINT) AS price
    FROM reportable_sales
    WHERE qty > 0 AND amount > 0 AND sku <> 'Unknown'
),
medians AS (
    SELECT sku, list(price ORDER BY price)[(count(*) + 1) // 2] AS median
    FROM lines
    GROUP BY sku
    HAVING count(*) >= 5
)
SELECT
    line_id,
    sku,
    (price::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS unit_price,
    (median::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS median_price
FROM lines JOIN medians USING (sku)
WHERE price > 5 * median OR 5 * price < median
