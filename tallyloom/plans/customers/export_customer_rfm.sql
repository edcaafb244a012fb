-- uses: clean_international_sales
SELECT
    customer,
    (DATE '2023-01-01' - max(date))::INTEGER AS recency_days,
    count(DISTINCT date) AS purchase_days,
    sum(gross_amount)::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY max(date)) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY count(DISTINCT date)) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(gross_amount)) - 1) // count(*) OVER ())::INT AS m_score
FROM clean_international_sales
WHERE customer IS NOT NULL AND date < DATE '2023-01-01'
GROUP BY customer
