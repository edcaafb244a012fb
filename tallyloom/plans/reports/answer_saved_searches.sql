-- Holds for patterns that mean the same in Java and in RE2.
-- uses: max_price_diff_across_platforms
WITH searches AS (
    SELECT
        search_id,
        coalesce(search_text, '') AS pattern,
        TRY(regexp_matches('', coalesce(search_text, ''))) IS NOT NULL AS is_valid
    FROM sku_searches
),
found AS (
    SELECT search_id, count(*) AS match_count, max(max_channel_diff) AS widest_diff
    FROM searches, max_price_diff_across_platforms
    WHERE is_valid AND (pattern = '' OR regexp_matches(sku, if(is_valid, pattern, ''), 'i'))
    GROUP BY search_id
)
SELECT search_id, is_valid, if(is_valid, coalesce(match_count, 0), NULL) AS match_count, widest_diff
FROM searches LEFT JOIN found USING (search_id)
