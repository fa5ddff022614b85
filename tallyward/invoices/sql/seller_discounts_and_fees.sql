-- uses: allocated_lines
SELECT store_code, seller_name,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT visit) FILTER (is_seller_fee) AS seller_fee_sessions,
    count(DISTINCT visit) FILTER (is_depot_fee) AS depot_fee_sessions,
    coalesce(sum(list_amount) FILTER (compared), 0)::DOUBLE AS list_total,
    coalesce(sum(allocated_revenue) FILTER (compared), 0) AS net_total,
    net_total / nullif(list_total, 0) AS realised_share
FROM (
    SELECT *, [customerno, date_tag] AS visit,
        is_billable AND list_amount IS NOT NULL AND allocated_revenue IS NOT NULL AS compared
    FROM allocated_lines
)
GROUP BY store_code, seller_name
