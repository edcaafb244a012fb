-- The last revision of each SKU and day, with the prices of the day before it.
-- uses: clean_revisions
WITH winners AS (
    SELECT *, [amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp] AS prices
    FROM clean_revisions
    QUALIFY row_number() OVER (PARTITION BY sku, effective_date ORDER BY revision_id DESC) = 1
)
SELECT *, lag(prices) OVER (PARTITION BY sku ORDER BY effective_date) AS previous FROM winners
