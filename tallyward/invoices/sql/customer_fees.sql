-- uses: prepared_lines
SELECT customerno,
    count(*) FILTER (is_seller_fee) AS seller_fee_lines,
    coalesce(sum(amount) FILTER (is_seller_fee), 0)::DOUBLE AS seller_fee_revenue,
    count(*) FILTER (is_depot_fee) AS depot_fee_lines,
    coalesce(sum(amount) FILTER (is_depot_fee), 0)::DOUBLE AS depot_fee_revenue
FROM prepared_lines
WHERE customerno IS NOT NULL AND (is_seller_fee OR is_depot_fee)
GROUP BY customerno
