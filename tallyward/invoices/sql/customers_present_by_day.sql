-- uses: prepared_lines
SELECT store_code, moment::DATE AS stay_day, count(DISTINCT customerno) AS customers
FROM (
    SELECT store_code, customerno, unnest(generate_series(
        greatest(enter_date, DATE '2013-01-01'),
        least(coalesce(leave_date, DATE '2013-12-31'), DATE '2013-12-31'),
        INTERVAL 1 DAY)) AS moment
    FROM prepared_lines
    WHERE store_code IS NOT NULL AND customerno IS NOT NULL AND enter_date IS NOT NULL
)
GROUP BY ALL
