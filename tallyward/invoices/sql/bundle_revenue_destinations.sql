-- uses: prepared_lines
WITH parts AS (
    SELECT customerno, date_tag,
        CASE WHEN is_billable THEN 'reported' ELSE 'unbilled' END AS outcome,
        CASE WHEN is_billable THEN category END AS receiver,
        sum(coalesce(amount, 0)) AS part
    FROM prepared_lines
    WHERE is_component
    GROUP BY ALL
), shares AS (
    SELECT *, sum(part) OVER (PARTITION BY customerno, date_tag) AS whole
    FROM parts
    QUALIFY whole <> 0
)
SELECT main_category_code AS bundle_code,
    coalesce(shares.outcome, 'unspread') AS outcome,
    receiver AS category,
    count(*) AS bundle_lines,
    fsum(coalesce(revenue, 0) * coalesce(part::DOUBLE / whole::DOUBLE, 1)) AS revenue
FROM prepared_lines line
LEFT JOIN shares
    ON shares.customerno IS NOT DISTINCT FROM line.customerno
    AND shares.date_tag IS NOT DISTINCT FROM line.date_tag
WHERE is_bundle
GROUP BY 1, 2, 3
