-- uses: reportable_sales
SELECT DISTINCT order_id, style FROM reportable_sales WHERE order_id <> '' AND style <> 'Unknown'
