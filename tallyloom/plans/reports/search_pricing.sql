-- uses: pricing_across_platforms
SELECT * FROM pricing_across_platforms WHERE regexp_matches(sku, '-x+l', 'i')
