-- uses: read_records
SELECT hospital, patient_id, count(*) AS units, max(recent) AS peak_units,
    first(issue_time ORDER BY recent DESC, issue_time) AS peak_at, max(recent) >= 10 AS massive
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY hospital, patient_id ORDER BY issue_time
        RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW) AS recent
    FROM read_records
    WHERE red_cell AND patient_id IS NOT NULL AND issue_time IS NOT NULL
)
GROUP BY hospital, patient_id
