-- uses: read_records
SELECT hospital, patient_id, product, issue_time AS issued_at, history, ward, unit_no,
    received_at, hgb, plt, aptt, pt, inr
FROM read_records
