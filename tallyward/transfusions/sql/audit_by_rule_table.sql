-- uses: read_records
WITH matched AS (
    SELECT *, list_filter(
            list_transform(
                string_split(history, lab || ' = ')[2:],
                lambda rest: regexp_extract(rest, '^\d+(\.\d+)?')),
            lambda digits: digits <> '')[1]::DOUBLE AS lab_value
    FROM read_records
    JOIN audit_rules ON len(list_filter(product_terms, lambda term: contains(product, term))) > 0
)
SELECT rule_id, rule_set, hospital,
    count(*) FILTER (lab_value < off_below OR lab_value > off_above) AS off_indication,
    count(*) FILTER (contains(history, lab) IS NOT TRUE) AS no_evidence,
    count(*) FILTER (contains(history, lab) AND age_seconds > max_age_hours::BIGINT * 3600)
        AS stale,
    count(*) AS total
FROM matched
GROUP BY ALL
