-- The last received row of each order line, raw and typed.
-- uses: typed_order_lines
SELECT *, count(*) OVER (PARTITION BY line_id) AS copies
FROM typed_order_lines
WHERE source = 'domestic_sales'
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY received_at DESC, order_id DESC, sale_date DESC, status DESC, fulfilment DESC,
        service_level DESC, style DESC, sku DESC, category DESC, size_label DESC, asin DESC,
        courier_status DESC, qty DESC, currency DESC, amount DESC, ship_state DESC,
        promotion_ids DESC, b2b DESC
) = 1
