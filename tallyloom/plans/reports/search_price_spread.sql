-- uses: max_price_diff_across_platforms
SELECT sku, max_channel_diff, max_platform, min_platform
FROM max_price_diff_across_platforms
WHERE regexp_matches(sku, '^(tn|dr)[0-9]+', 'i')
