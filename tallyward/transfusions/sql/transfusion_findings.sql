-- uses: read_records
WITH classified AS (
    SELECT *, 'red_cell' AS product_class, 'HGB' AS lab, hgb AS lab_value, hgb > 10 AS beyond
    FROM read_records WHERE red_cell
    UNION ALL
    SELECT *, 'platelet', 'PLT', plt, plt > 100 FROM read_records WHERE platelet
    UNION ALL
    SELECT *, 'plasma', 'INR', inr, inr < 1.5 FROM read_records WHERE plasma
)
SELECT hospital, patient_id, ward, unit_no, product_class, issue_time AS issued_at, lab_value,
    evidence_at, age_seconds,
    coalesce(beyond, false) AS off_indication,
    NOT coalesce(contains(history, lab), false) AS no_evidence,
    coalesce(contains(history, lab) AND age_seconds > 86400, false) AS stale
FROM classified
