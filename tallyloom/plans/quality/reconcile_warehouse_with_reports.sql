-- uses: typed_order_lines
SELECT
    date_trunc('month', warehouse.date)::DATE AS month,
    CASE
        WHEN NOT is_reportable THEN 'dropped'
        WHEN report.date IS NULL AND warehouse.date IS NOT NULL THEN 'date_lost'
        WHEN report.date IS DISTINCT FROM warehouse.date::DATE THEN 'date_differs'
        WHEN report.b2b IS DISTINCT FROM warehouse.b2b THEN 'b2b_differs'
        WHEN report.sku IS DISTINCT FROM warehouse.sku THEN 'sku_differs'
        ELSE 'same'
    END AS outcome,
    count(*) AS row_count,
    sum(warehouse.amount) AS warehouse_amount
FROM typed_order_lines
WHERE source = 'domestic_sales'
GROUP BY 1, 2
