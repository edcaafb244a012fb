-- Each table gets one row that does not count, so that the columns of an empty one appear too.
-- uses: typed_order_lines, typed_ledger_lines
WITH cells AS (
    SELECT
        'domestic_sales' AS source_table,
        counts,
        unnest(['sale_date', 'qty', 'amount', 'b2b']) AS column_name,
        unnest([sale_date, qty, amount, b2b]) AS text,
        unnest([
            report.date IS NOT NULL, report.qty IS NOT NULL,
            report.amount IS NOT NULL, report.b2b IS NOT NULL
        ]) AS parsed
    FROM (
        SELECT true AS counts, * FROM typed_order_lines WHERE source = 'domestic_sales'
        UNION ALL BY NAME SELECT false AS counts
    )
    UNION ALL
    SELECT
        'export_sales',
        counts,
        unnest(['sale_date', 'pcs', 'rate', 'gross_amt']),
        unnest([sale_date, pcs, rate, gross_amt]),
        unnest([
            typed.date IS NOT NULL, typed.pieces IS NOT NULL,
            typed.rate IS NOT NULL, typed.gross_amount IS NOT NULL
        ])
    FROM (
        SELECT true AS counts, * FROM typed_ledger_lines WHERE NOT shifted
        UNION ALL BY NAME SELECT false AS counts
    )
    UNION ALL
    SELECT
        'price_list',
        counts,
        column_name,
        text,
        TRY_CAST(regexp_extract(replace(text, ',', ''), '^[0-9]+$') AS INTEGER) IS NOT NULL
    FROM (SELECT true AS counts, * FROM price_list UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^weight$|^tp$|mrp')))
),
tallies AS (
    SELECT *, coalesce(text, '') = '' AS missing, count(*) FILTER (counts) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    source_table,
    column_name,
    sum(if(missing, n, 0))::BIGINT AS missing_rows,
    sum(if(parsed, n, 0))::BIGINT AS parsed_rows,
    sum(if(missing OR parsed, 0, n))::BIGINT AS failed_rows,
    first(text ORDER BY n DESC, text) FILTER (NOT missing AND NOT parsed) AS top_failure
FROM tallies
GROUP BY source_table, column_name
