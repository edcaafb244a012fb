-- uses: style_baskets
WITH RECURSIVE subsets AS (
    SELECT order_id, [style] AS styles FROM style_baskets
    UNION ALL
    SELECT order_id, list_append(styles, style)
    FROM subsets JOIN style_baskets USING (order_id)
    WHERE style > styles[-1] AND len(styles) < 4
)
SELECT styles, len(styles)::INTEGER AS set_size, count(*) AS orders
FROM subsets
WHERE len(styles) >= 2
GROUP BY styles
HAVING orders >= 5 AND orders * 20000 >= (SELECT count(DISTINCT order_id) FROM style_baskets)
