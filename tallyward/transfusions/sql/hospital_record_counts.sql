SELECT hospital, count(hospitals.hospital) > 0 AS listed, count(received_at) AS all_rows,
    count(patient_id) AS records, count(DISTINCT patient_id) AS patients,
    max(received_at) AS last_received_at
FROM transfusions FULL JOIN hospitals USING (hospital)
GROUP BY hospital
