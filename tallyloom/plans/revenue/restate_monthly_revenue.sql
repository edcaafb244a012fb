-- uses: latest_lines, latest_messages
WITH versions AS (
    SELECT false AS is_after, is_reportable, unnest(report) FROM latest_lines
    UNION ALL
    SELECT true, is_reportable, unnest(report)
    FROM latest_lines ANTI JOIN latest_messages USING (line_id)
    UNION ALL
    SELECT true, is_reportable, unnest(report) FROM latest_messages WHERE change_kind <> 'delete'
)
SELECT
    month,
    style,
    count(*) FILTER (NOT is_after) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    sum(if(is_after, 0, amount))::DOUBLE AS revenue_before,
    sum(if(is_after, amount, 0))::DOUBLE AS revenue_after,
    sum(if(is_after, amount, -amount))::DOUBLE AS revenue_change
FROM versions
WHERE is_reportable
GROUP BY month, style
HAVING revenue_change <> 0 OR orders_before <> orders_after
