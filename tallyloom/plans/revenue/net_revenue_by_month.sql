-- uses: latest_lines
WITH lines AS (
    SELECT
        report.month,
        report.amount,
        nullif(order_id, '') AS order_id,
        nullif(translate(
            trim(COLUMNS('^status$|^currency$'), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), '')
    FROM latest_lines
    WHERE is_reportable
)
SELECT
    month,
    currency,
    sum(amount)::DOUBLE AS gross_revenue,
    sum(if(status = 'CANCELLED', amount, 0))::DOUBLE AS cancelled_revenue,
    sum(if(status = 'RETURNED', amount, 0))::DOUBLE AS returned_revenue,
    sum(if(status IN ('CANCELLED', 'RETURNED'), 0, amount))::DOUBLE AS net_revenue,
    count(DISTINCT if(status IN ('CANCELLED', 'RETURNED'), NULL, order_id)) AS net_orders
FROM lines
GROUP BY ALL
