-- uses: customer_revenue
SELECT
    coalesce(nullif(concat_ws('+',
        CASE grouping(state) WHEN 0 THEN 'state' END,
        CASE grouping(gender) WHEN 0 THEN 'gender' END,
        CASE grouping(age_band) WHEN 0 THEN 'age_band' END), ''), 'all') AS grouped_by,
    state, gender, age_band,
    count(*) AS customers,
    count(*) FILTER (seller_fee_includes = 'YES') AS seller_fee_customers,
    count(*) FILTER (depot_fee_includes = 'YES') AS depot_fee_customers,
    sum(revenue) AS revenue
FROM (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM customer_revenue)
GROUP BY CUBE (state, gender, age_band)
HAVING count(*) > 0
