-- uses: allocated_lines
SELECT store_code,
    row_number() OVER (
        PARTITION BY store_code ORDER BY round(revenue, 4) DESC, customerno)::INTEGER AS place,
    customerno, revenue,
    revenue / nullif(round(sum(revenue) OVER (PARTITION BY store_code), 9), 0) AS store_share
FROM (
    SELECT store_code, customerno, coalesce(sum(allocated_revenue), 0) AS revenue
    FROM allocated_lines
    WHERE is_billable AND store_code IS NOT NULL AND customerno IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
