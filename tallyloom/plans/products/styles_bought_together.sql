-- uses: style_baskets
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY style) AS baskets FROM style_baskets
)
SELECT
    a.style,
    b.style AS other_style,
    count(*) AS shared_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM counted) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.style <> b.style
GROUP BY a.style, b.style, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY a.style ORDER BY count(*) DESC, b.style) <= 3
