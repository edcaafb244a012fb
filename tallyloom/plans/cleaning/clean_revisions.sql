-- The cleaned price revisions that name a SKU.
SELECT
    revision_id,
    effective_date,
    sku,
    nullif(catalog_name, '') AS catalog,
    nullif(category, '') AS category,
    TRY_CAST(regexp_extract(replace(COLUMNS('^tp$|_mrp$'), ',', ''), '^[0-9]+$') AS INTEGER)
FROM price_revisions
WHERE sku <> ''
