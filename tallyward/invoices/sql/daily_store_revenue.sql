-- uses: prepared_lines
SELECT store_code, booked_at::DATE AS booked_day,
    count(*) AS lines,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(*) FILTER (is_bundle) AS bundle_lines,
    coalesce(sum(amount) FILTER (is_bundle), 0)::DOUBLE AS bundle_revenue
FROM prepared_lines
WHERE booked_at IS NOT NULL
GROUP BY ALL
