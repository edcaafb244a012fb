-- uses: clean_international_sales
WITH best AS (
    SELECT customer
    FROM clean_international_sales
    WHERE customer IS NOT NULL
    GROUP BY customer
    ORDER BY sum(gross_amount) DESC, customer
    LIMIT 10
)
SELECT month, customer, sum(gross_amount)::DOUBLE AS revenue
FROM clean_international_sales JOIN best USING (customer)
GROUP BY ALL
