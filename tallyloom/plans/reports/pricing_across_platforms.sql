-- uses: clean_pricing
SELECT
    sku,
    amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp
FROM clean_pricing
