-- uses: read_records
SELECT unit_no, count(*) AS records, count(DISTINCT (hospital, patient_id)) AS patients,
    array_to_string(list_sort(list(DISTINCT hospital)), '; ') AS hospitals,
    min(issue_time) AS first_issued_at, max(issue_time) AS last_issued_at
FROM read_records
WHERE trim(unit_no, ' ') <> '' AND patient_id IS NOT NULL
GROUP BY unit_no
HAVING patients > 1
