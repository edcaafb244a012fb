-- uses: reportable_sales
SELECT * EXCLUDE (line_id, order_id, received_at) FROM reportable_sales
