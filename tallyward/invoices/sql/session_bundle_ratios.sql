-- uses: prepared_lines
SELECT customerno, date_tag,
    count(*) FILTER (is_bundle) AS bundle_lines,
    count(*) FILTER (is_component) AS component_lines,
    (sum(coalesce(amount, 0)) FILTER (is_bundle))::DOUBLE AS bundle_revenue,
    (sum(coalesce(amount, 0)) FILTER (is_component))::DOUBLE AS component_revenue,
    bundle_revenue / nullif(component_revenue, 0) AS ratio
FROM prepared_lines
WHERE is_bundle OR is_component
GROUP BY customerno, date_tag
