-- uses: typed_order_lines, typed_ledger_lines
SELECT
    source AS source_table,
    line_id AS source_id,
    CASE
        WHEN coalesce(amount, '') = '' THEN 'amount_missing'
        WHEN report.amount IS NULL THEN 'amount_invalid'
        WHEN coalesce(qty, '') = '' THEN 'qty_missing'
        ELSE 'qty_invalid'
    END AS reason,
    nullif(if(report.amount IS NULL, amount, qty), '') AS raw_value
FROM typed_order_lines
WHERE source = 'domestic_sales' AND NOT is_reportable
UNION ALL
SELECT
    'export_sales',
    row_id,
    CASE
        WHEN coalesce(sale_date, '') = '' THEN 'date_missing'
        WHEN NOT has_date_shape THEN 'date_shape'
        WHEN coalesce(gross_amt, '') = '' THEN 'gross_missing'
        ELSE 'gross_invalid'
    END,
    nullif(if(has_date_shape, gross_amt, sale_date), '')
FROM typed_ledger_lines
WHERE NOT shifted AND NOT is_kept
