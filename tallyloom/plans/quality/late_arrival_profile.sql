-- uses: reportable_sales
SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) AS row_count,
    avg((wait <= 1)::INTEGER) AS complete_after_1d,
    avg((wait <= 7)::INTEGER) AS complete_after_7d,
    avg((wait <= 30)::INTEGER) AS complete_after_30d,
    greatest(max(wait), 0)::INTEGER AS days_to_complete
FROM (
    SELECT date, make_timestamp(epoch_us(received_at))::DATE - last_day(date) AS wait
    FROM reportable_sales
    WHERE date IS NOT NULL
)
GROUP BY 1
