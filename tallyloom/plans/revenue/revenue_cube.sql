-- uses: clean_sales
SELECT
    grouping(month, fulfilment, b2b)::INTEGER AS rolled_up,
    month,
    fulfilment,
    b2b,
    sum(amount)::DOUBLE AS revenue,
    sum(qty)::BIGINT AS units,
    count(*) AS orders
FROM clean_sales
GROUP BY CUBE (month, fulfilment, b2b)
HAVING orders > 0
