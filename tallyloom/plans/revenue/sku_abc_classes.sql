-- uses: clean_sales
WITH ranked AS (
    SELECT
        sku,
        sum(amount) AS own,
        row_number() OVER best_first AS place,
        sum(own) OVER best_first AS through,
        sum(own) OVER () AS total
    FROM clean_sales
    WHERE sku <> 'Unknown'
    GROUP BY sku
    HAVING own > 0
    WINDOW best_first AS (ORDER BY sum(amount) DESC, sku)
)
SELECT
    sku,
    own::DOUBLE AS revenue,
    place,
    through / total AS cumulative_share,
    CASE
        WHEN 100 * (through - own) < 80 * total THEN 'A'
        WHEN 100 * (through - own) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
