-- uses: allocated_lines
SELECT date_tag,
    coalesce(sum(amount), 0)::DOUBLE AS booked,
    coalesce(sum(amount) FILTER (is_bundle), 0)::DOUBLE AS bundles,
    coalesce(sum(amount) FILTER (NOT is_bundle AND NOT is_billable), 0)::DOUBLE AS excluded,
    coalesce(sum(amount) FILTER (is_billable AND is_component), 0)::DOUBLE AS components,
    coalesce(sum(amount) FILTER (is_billable AND NOT is_component), 0)::DOUBLE AS plain,
    coalesce(sum(amount) FILTER (is_bundle AND ratio IS NULL), 0)::DOUBLE AS unspread_bundles,
    coalesce(sum(amount) FILTER (is_billable AND is_component AND ratio IS NULL), 0)::DOUBLE
        AS unpriced_components,
    coalesce(sum(allocated_revenue) FILTER (is_billable), 0) AS reported
FROM allocated_lines
GROUP BY date_tag
