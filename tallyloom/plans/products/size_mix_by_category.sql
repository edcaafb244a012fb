-- uses: clean_warehouse_sales
WITH sold AS (
    SELECT
        nullif(translate(
            trim(COLUMNS('^category$|^size$'), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), ''),
        qty
    FROM clean_warehouse_sales
    WHERE qty > 0
)
SELECT
    category,
    size,
    sum(qty)::BIGINT AS units,
    sum(qty) / sum(sum(qty)) OVER (PARTITION BY category) AS unit_share
FROM sold
GROUP BY category, size
