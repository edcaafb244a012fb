-- uses: clean_warehouse_sales
WITH RECURSIVE listings AS (
    SELECT sku, asin, sum(amount) AS revenue
    FROM clean_warehouse_sales
    WHERE NOT regexp_full_match(sku, ' *|[uU][nN][kK][nN][oO][wW][nN]')
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.sku AS member, b.sku AS linked
    FROM listings AS a JOIN listings AS b USING (asin)
),
reach AS (
    SELECT DISTINCT sku, sku AS member FROM listings
    UNION
    SELECT sku, linked FROM reach JOIN links USING (member)
)
SELECT
    reach.sku,
    min(member) AS group_sku,
    count(DISTINCT member) AS group_size,
    sum(revenue) AS group_revenue
FROM reach JOIN listings ON member = listings.sku
GROUP BY reach.sku
