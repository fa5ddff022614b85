-- uses: transfusion_findings, history_lab_readings
WITH issues AS (
    SELECT DISTINCT hospital, patient_id, product_class, issued_at,
        CASE product_class WHEN 'red_cell' THEN 'HGB' WHEN 'platelet' THEN 'PLT' ELSE 'INR' END
            AS lab
    FROM transfusion_findings
    WHERE patient_id IS NOT NULL AND issued_at IS NOT NULL
), readings AS (
    SELECT hospital, patient_id, lab, measured_at, min(lab_value) AS lab_value
    FROM history_lab_readings
    GROUP BY ALL
), tested AS (
    SELECT issues.*,
        arg_max(lab_value, measured_at) FILTER (measured_at <= issued_at) AS earlier,
        arg_min(lab_value, measured_at) FILTER (measured_at > issued_at) AS later
    FROM issues
    LEFT JOIN readings
        ON readings.hospital = issues.hospital
        AND readings.patient_id = issues.patient_id
        AND readings.lab = issues.lab
        AND measured_at BETWEEN issued_at - INTERVAL 1 DAY AND issued_at + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT hospital, product_class, count(*) AS issues, count(earlier) AS tested_before,
    count(later) AS tested_after, count(later - earlier) AS tested_twice,
    avg(later - earlier) AS mean_change
FROM tested
GROUP BY ALL
