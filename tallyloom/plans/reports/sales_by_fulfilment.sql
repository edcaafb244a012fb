-- uses: clean_sales
SELECT fulfilment, sum(amount)::DOUBLE AS revenue, count(*) AS orders FROM clean_sales GROUP BY ALL
