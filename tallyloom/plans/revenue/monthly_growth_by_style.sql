-- uses: clean_sales
WITH months AS (
    SELECT style, date_trunc('month', date)::DATE AS month, sum(amount) AS revenue
    FROM clean_sales
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    this.style,
    this.month,
    this.revenue::DOUBLE AS revenue,
    last_month.revenue::DOUBLE AS previous_month_revenue,
    last_year.revenue::DOUBLE AS previous_year_revenue,
    CASE WHEN last_month.revenue > 0
        THEN (this.revenue - last_month.revenue) / last_month.revenue
    END AS growth
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.style = this.style AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.style = this.style AND last_year.month = this.month - INTERVAL 12 MONTH
