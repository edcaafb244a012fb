-- uses: clean_sales
SELECT
    fulfilment,
    sum(amount)::DOUBLE AS revenue,
    sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS share
FROM clean_sales
GROUP BY fulfilment
