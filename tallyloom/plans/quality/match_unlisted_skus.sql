-- uses: market_sales
WITH unlisted AS (
    SELECT
        sku,
        count(*) AS sale_rows,
        sum(amount)::DOUBLE AS revenue,
        upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM market_sales ANTI JOIN price_list USING (sku)
    WHERE sku <> 'Unknown'
    GROUP BY sku
),
listed AS (
    SELECT
        nullif(upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')), '') AS plain,
        min(sku) AS listed_sku
    FROM price_list
    GROUP BY plain
)
SELECT sku, sale_rows, revenue, listed_sku FROM unlisted LEFT JOIN listed USING (plain)
