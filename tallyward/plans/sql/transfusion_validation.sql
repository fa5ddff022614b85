-- uses: read_records
WITH checked AS (
    SELECT hospital, patient_id, product, issued_at, unit_no, copies,
        coalesce(trim(patient_id, ' '), '') = '' AS no_patient,
        coalesce(trim(product, ' '), '') = '' AS no_product,
        issue_time IS NULL AS bad_issue_time,
        stamp IS NOT NULL AND evidence_at IS NULL AS bad_evidence_time,
        evidence_at > issue_time AS evidence_after_issue,
        copies > 1 AS repeated
    FROM (SELECT *, count(*) AS copies FROM read_records GROUP BY ALL)
)
SELECT * EXCLUDE (applies)
FROM checked UNPIVOT (applies FOR problem IN (
    no_patient, no_product, bad_issue_time, bad_evidence_time, evidence_after_issue, repeated))
WHERE applies
