-- uses: clean_sales, top_categories
SELECT date_trunc('month', date)::DATE AS month, category, sum(amount)::DOUBLE AS revenue
FROM clean_sales JOIN top_categories ON style = category
WHERE date IS NOT NULL
GROUP BY 1, 2
