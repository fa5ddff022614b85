-- uses: allocated_lines
SELECT
    CASE grouping(state, store_code, category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'store' WHEN 3 THEN 'state' ELSE 'all'
    END AS rollup_level,
    state, store_code, category,
    count(*) AS lines,
    count(DISTINCT customerno) AS customers,
    coalesce(sum(allocated_revenue), 0) AS revenue
FROM allocated_lines
WHERE is_billable
GROUP BY ROLLUP (state, store_code, category)
HAVING count(*) > 0
