-- One row per price row and channel, priced or not.
-- uses: clean_pricing, channels
SELECT
    *,
    [amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp][place] AS price
FROM (SELECT row_number() OVER () AS row_no, * FROM clean_pricing), channels
