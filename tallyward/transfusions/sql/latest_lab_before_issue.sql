-- uses: transfusion_findings, history_lab_readings
WITH issues AS (
    SELECT hospital, patient_id, product_class, issued_at, count(*) AS units
    FROM transfusion_findings
    WHERE patient_id IS NOT NULL AND issued_at IS NOT NULL
    GROUP BY ALL
)
SELECT issues.*, measured_at, lab_value,
    CASE
        WHEN measured_at IS NULL THEN 'no_evidence'
        WHEN date_diff('second', measured_at, issued_at) > 86400 THEN 'stale'
        WHEN CASE lab WHEN 'HGB' THEN lab_value > 10 WHEN 'PLT' THEN lab_value > 100
            ELSE lab_value < 1.5 END THEN 'off_indication'
        ELSE 'indicated'
    END AS verdict
FROM issues
LEFT JOIN history_lab_readings reading
    ON reading.hospital = issues.hospital
    AND reading.patient_id = issues.patient_id
    AND lab = CASE product_class WHEN 'red_cell' THEN 'HGB' WHEN 'platelet' THEN 'PLT'
        ELSE 'INR' END
    AND measured_at <= issued_at
QUALIFY row_number() OVER (
    PARTITION BY issues.hospital, issues.patient_id, product_class, issued_at
    ORDER BY measured_at DESC, lab_value) = 1
