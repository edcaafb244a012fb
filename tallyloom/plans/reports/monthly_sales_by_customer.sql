-- uses: clean_international_sales
SELECT month, customer, sum(gross_amount)::DOUBLE AS revenue
FROM clean_international_sales
GROUP BY 1, 2
QUALIFY row_number() OVER (ORDER BY month NULLS FIRST, customer NULLS FIRST) <= 10
