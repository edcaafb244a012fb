-- Every export ledger line, typed once as written and once with its first columns shifted back.
WITH readings AS (
    SELECT false AS shifted, * FROM export_sales
    UNION ALL
    SELECT
        true,
        * REPLACE (
            month_label AS sale_date, customer_name AS month_label, sale_date AS customer_name
        )
    FROM export_sales
    WHERE NOT regexp_full_match(coalesce(export_sales.sale_date, ''), '\d\d-\d\d-\d\d')
)
SELECT
    *,
    '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*' AS number,
    coalesce(regexp_full_match(sale_date, '\d\d-\d\d-\d\d'), false) AS has_date_shape,
    {
        date: CASE WHEN has_date_shape
            THEN try_strptime(sale_date[1:6] || '20' || sale_date[7:8], '%m-%d-%Y')::DATE
        END,
        month: nullif(month_label, ''),
        customer: nullif(customer_name, ''),
        style: coalesce(nullif(style, ''), 'Unknown'),
        sku: coalesce(nullif(sku, ''), 'Unknown'),
        size: coalesce(nullif(size_label, ''), 'Unknown'),
        pieces: CASE WHEN regexp_full_match(pcs, number)
            THEN TRY_CAST(trunc(TRY_CAST(pcs AS DECIMAL(38, 18))) AS INTEGER)
        END,
        rate: CASE WHEN regexp_full_match(rate, number) THEN TRY_CAST(rate AS DECIMAL(18, 4)) END,
        gross_amount: CASE WHEN regexp_full_match(replace(gross_amt, ',', ''), number)
            THEN TRY_CAST(replace(gross_amt, ',', '') AS DECIMAL(18, 4))
        END
    } AS typed,
    has_date_shape AND typed['gross_amount'] IS NOT NULL AS is_kept
FROM readings
