-- uses: clean_sales, clean_international_sales
WITH counts AS (
    SELECT 'domestic_sales' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM domestic_sales
    UNION ALL BY NAME
    SELECT 'export_sales' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM export_sales
    UNION ALL BY NAME
    SELECT 'price_list' AS dataset, count(*) - count(nullif(COLUMNS(*), ''))
    FROM price_list
    UNION ALL BY NAME
    SELECT 'clean_sales' AS dataset, count(*) - count(COLUMNS(*))
    FROM clean_sales
    UNION ALL BY NAME
    SELECT 'clean_international_sales' AS dataset, count(*) - count(COLUMNS(*))
    FROM clean_international_sales
)
UNPIVOT counts ON COLUMNS(* EXCLUDE dataset) INTO NAME column_name VALUE null_count
