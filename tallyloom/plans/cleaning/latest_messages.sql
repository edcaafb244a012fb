-- The winning change message of each order line, raw and typed.
-- uses: typed_order_lines
SELECT *
FROM typed_order_lines
WHERE source = 'sales_updates'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, update_id DESC) = 1
