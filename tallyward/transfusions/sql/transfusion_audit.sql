-- uses: counted_records
SELECT hospital,
    coalesce(sum(COLUMNS('^(?:red_cell|platelet|plasma|all)_')), 0)::BIGINT,
    count(DISTINCT patient_id) AS patients
FROM counted_records FULL JOIN hospitals USING (hospital)
GROUP BY hospital
