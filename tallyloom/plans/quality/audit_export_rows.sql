-- uses: typed_ledger_lines
WITH lines AS (
    SELECT row_id, unnest(typed), row_number() OVER (PARTITION BY typed ORDER BY row_id) AS copy_no
    FROM typed_ledger_lines
    WHERE is_kept AND NOT shifted
)
SELECT row_id, 'impossible_date' AS issue FROM lines WHERE date IS NULL
UNION ALL
SELECT row_id, 'month_mismatch' FROM lines WHERE coalesce(month, '') <> strftime(date, '%b-%y')
UNION ALL
SELECT row_id, 'gross_mismatch'
FROM lines
WHERE abs(pieces * rate::DECIMAL(28, 4) - gross_amount) > 0.01
UNION ALL
SELECT row_id, 'repeated' FROM lines WHERE copy_no > 1
