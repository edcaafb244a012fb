-- uses: typed_order_lines
SELECT unnest(warehouse) FROM typed_order_lines WHERE source = 'domestic_sales'
