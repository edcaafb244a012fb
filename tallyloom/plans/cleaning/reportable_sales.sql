-- Cleaned domestic sales with the ids and the arrival time of each row.
-- uses: typed_order_lines
SELECT line_id, order_id, received_at, unnest(report)
FROM typed_order_lines
WHERE source = 'domestic_sales' AND is_reportable
