-- uses: clean_international_sales
WITH purchases AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY customer))::DATE AS cohort
    FROM clean_international_sales
    WHERE customer IS NOT NULL AND date IS NOT NULL
),
cohorts AS (
    SELECT cohort, count(DISTINCT customer) AS members FROM purchases GROUP BY cohort
)
SELECT
    cohort,
    date_diff('month', cohort, date)::INTEGER AS months_since,
    count(DISTINCT customer) AS active_customers,
    sum(gross_amount)::DOUBLE AS revenue,
    count(DISTINCT customer) / max(members) AS retention
FROM purchases JOIN cohorts USING (cohort)
GROUP BY 1, 2
