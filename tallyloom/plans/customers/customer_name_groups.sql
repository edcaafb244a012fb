-- Holds for names whose letters upper-case to a single letter each.
-- uses: clean_international_sales
WITH RECURSIVE names AS (
    SELECT
        customer,
        translate(upper(customer), ' .,', '') AS plain,
        count(*) AS lines,
        sum(gross_amount) AS revenue
    FROM clean_international_sales
    WHERE customer IS NOT NULL
    GROUP BY customer
),
shortened AS (
    SELECT customer, cut, if(cut = 0, plain, left(plain, cut - 1) || substr(plain, cut + 1)) AS rest
    FROM (SELECT *, unnest(range(length(plain) + 1)) AS cut FROM names)
),
links AS (
    SELECT DISTINCT a.customer AS member, b.customer AS linked
    FROM shortened AS a JOIN shortened AS b USING (rest)
    WHERE a.cut = b.cut OR a.cut = 0 OR b.cut = 0
),
reach AS (
    SELECT customer, customer AS member FROM names
    UNION
    SELECT customer, linked FROM reach JOIN links USING (member)
)
SELECT
    reach.customer,
    first(member ORDER BY lines DESC, member) AS main_name,
    count(*) AS spellings,
    sum(revenue)::DOUBLE AS group_revenue
FROM reach JOIN names ON member = names.customer
GROUP BY reach.customer
