-- Every exported row and every change message, typed for the reports and for the warehouse.
WITH lines AS (
    SELECT 'domestic_sales' AS source, * FROM domestic_sales
    UNION ALL BY NAME
    SELECT 'sales_updates' AS source, * FROM sales_updates
),
parsed AS (
    SELECT
        *,
        '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*' AS number,
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens,
        CASE WHEN regexp_full_match(qty, number)
            THEN trunc(TRY_CAST(regexp_extract(qty, '[^[:space:]]+') AS DECIMAL(38, 18)))
        END AS whole_qty,
        CASE WHEN regexp_full_match(amount, number)
            THEN regexp_extract(amount, '[^[:space:]]+')
        END AS amount_text,
        lower(regexp_replace(b2b, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS b2b_text,
        CASE WHEN regexp_full_match(sale_date, '\d\d-\d\d-\d\d')
            THEN try_strptime(sale_date[1:6] || '20' || sale_date[7:8], '%m-%d-%Y')::DATE
        END AS strict_date
    FROM lines
)
SELECT
    * EXCLUDE (number, tokens, whole_qty, amount_text, b2b_text, strict_date),
    {
        date: strict_date,
        status: nullif(status, ''),
        fulfilment: nullif(fulfilment, ''),
        style: coalesce(nullif(style, ''), 'Unknown'),
        sku: coalesce(nullif(sku, ''), 'Unknown'),
        asin: nullif(asin, ''),
        courier_status: coalesce(nullif(courier_status, ''), 'Unknown'),
        qty: TRY_CAST(whole_qty AS INTEGER),
        amount: TRY_CAST(amount_text AS DECIMAL(18, 4)),
        b2b: CASE
            WHEN b2b_text IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN b2b_text IN ('f', 'false', 'n', 'no', '0') THEN false
        END,
        currency: nullif(currency, ''),
        month: strftime(strict_date, '%Y-%m')
    } AS report,
    {
        category: if(list_contains(tokens, category), NULL, category),
        size: if(list_contains(tokens, size_label), NULL, size_label),
        date: CASE WHEN regexp_full_match(sale_date, '\d\d?-\d\d?-\d\d')
            THEN try_strptime(sale_date, '%m-%d-%y')
        END,
        status: if(list_contains(tokens, status), NULL, status),
        fulfilment: if(list_contains(tokens, fulfilment), NULL, fulfilment),
        style: if(list_contains(tokens, style), NULL, style),
        sku: if(list_contains(tokens, sku), NULL, sku),
        asin: if(list_contains(tokens, asin), NULL, asin),
        courier_status: if(list_contains(tokens, courier_status), NULL, courier_status),
        qty: coalesce(TRY_CAST(whole_qty AS BIGINT), 0),
        amount: if(isfinite(amount_text::DOUBLE), amount_text::DOUBLE, 0),
        b2b: CASE b2b WHEN 'True' THEN true WHEN 'False' THEN false END,
        currency: if(list_contains(tokens, currency), NULL, currency)
    } AS warehouse,
    report['qty'] IS NOT NULL AND report['amount'] IS NOT NULL AS is_reportable
FROM parsed
