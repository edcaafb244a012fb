SELECT
    nullif(row_index, '') AS index,
    nullif(sku, '') AS sku,
    nullif(catalog_name, '') AS catalog,
    nullif(category, '') AS category,
    TRY_CAST(regexp_extract(replace(COLUMNS('^weight$|^tp$|mrp'), ',', ''), '^[0-9]+$') AS INTEGER),
    nullif(note, '') AS note
FROM price_list
