-- Every prepared line with its session's ratio and its allocated revenue.
-- uses: prepared_lines
SELECT *, CASE WHEN is_component THEN revenue * ratio ELSE revenue END AS allocated_revenue
FROM (
    SELECT *,
        (sum(coalesce(amount, 0)) FILTER (is_bundle) OVER visit)::DOUBLE
            / nullif(sum(coalesce(amount, 0)) FILTER (is_component) OVER visit, 0)::DOUBLE AS ratio
    FROM prepared_lines
    WINDOW visit AS (PARTITION BY customerno, date_tag)
)
