-- uses: daily_prices
SELECT
    sku,
    effective_date AS valid_from,
    lead(effective_date) OVER (PARTITION BY sku ORDER BY effective_date) AS valid_to,
    amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp
FROM daily_prices
WHERE prices IS DISTINCT FROM previous
