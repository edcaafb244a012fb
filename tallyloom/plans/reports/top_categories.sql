-- uses: clean_sales
SELECT style AS category FROM clean_sales GROUP BY style ORDER BY sum(amount) DESC, style LIMIT 5
