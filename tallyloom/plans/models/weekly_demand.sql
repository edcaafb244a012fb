-- Prices are divided in whole ten-thousandths, because DuckDB divides decimals as doubles.
-- uses: clean_sales
SELECT
    style,
    sum(qty) AS units,
    (((sum(amount) * 20000)::HUGEINT + units) // (2 * units)) / 10000 AS price
FROM clean_sales
WHERE date IS NOT NULL AND qty > 0 AND amount > 0 AND style <> 'Unknown'
GROUP BY style, date_trunc('week', date)
HAVING price > 0
