-- uses: clean_pricing, clean_revisions
WITH due AS (
    SELECT *
    FROM clean_revisions
    WHERE effective_date <= DATE '2022-05-31'
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY effective_date DESC, revision_id DESC) = 1
)
SELECT
    sku, catalog, category, tp,
    amazon_mrp, amazon_fba_mrp, myntra_mrp, ajio_mrp,
    flipkart_mrp, snapdeal_mrp, paytm_mrp, limeroad_mrp,
    revision_id
FROM (SELECT * FROM due UNION ALL BY NAME SELECT * FROM clean_pricing ANTI JOIN due USING (sku))
