-- uses: weekly_demand
SELECT style, weeks, if(abs(slope) < 1e-6, 0, slope) AS elasticity
FROM (
    SELECT style, count(*) AS weeks, regr_slope(ln(units), ln(price)) AS slope
    FROM weekly_demand
    GROUP BY style
    HAVING weeks >= 8 AND count(DISTINCT price) > 1
)
