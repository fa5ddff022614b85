-- uses: prepared_lines
WITH cents AS (
    SELECT *, coalesce(round(amount * 100), 0)::BIGINT AS revenue_cents FROM prepared_lines
), totals AS (
    SELECT *,
        sum(revenue_cents) FILTER (is_bundle) OVER visit AS bundles,
        sum(revenue_cents) FILTER (is_component) OVER visit AS components
    FROM cents
    WINDOW visit AS (PARTITION BY customerno, date_tag)
), shares AS (
    SELECT *,
        bundles * revenue_cents * sign(components) AS scaled,
        (scaled % abs(components) + abs(components)) % abs(components) AS lost,
        (scaled - lost) // abs(components) AS whole
    FROM totals
    WHERE is_component AND bundles IS NOT NULL AND components <> 0
)
SELECT line_id, customerno, date_tag, revenue_cents,
    (whole + (row_number() OVER (visit ORDER BY lost DESC, line_id)
        <= bundles - sum(whole) OVER visit)::INTEGER)::BIGINT AS allocated_cents
FROM shares
WINDOW visit AS (PARTITION BY customerno, date_tag)
