-- uses: channel_prices
SELECT
    sku,
    amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp,
    max(price) - min(price) AS max_channel_diff,
    first(channel ORDER BY price DESC, place) FILTER (price IS NOT NULL) AS max_platform,
    first(channel ORDER BY price, place) FILTER (price IS NOT NULL) AS min_platform
FROM channel_prices
GROUP BY
    row_no, sku,
    amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp
