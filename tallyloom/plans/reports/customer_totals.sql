-- uses: monthly_sales_by_customer
SELECT customer, sum(revenue) AS revenue
FROM monthly_sales_by_customer
WHERE customer IS NOT NULL
GROUP BY customer
