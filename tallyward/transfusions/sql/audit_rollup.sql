-- uses: transfusion_findings
SELECT
    CASE grouping(region_name, hospital, ward)
        WHEN 0 THEN 'ward' WHEN 1 THEN 'hospital' WHEN 3 THEN 'region' ELSE 'all'
    END AS rollup_level,
    region_name, hospital, ward,
    count(*) FILTER (off_indication) AS off_indication,
    count(*) FILTER (no_evidence) AS no_evidence,
    count(*) FILTER (stale) AS stale,
    count(*) AS total,
    count(DISTINCT [hospital, patient_id]) FILTER (patient_id IS NOT NULL) AS patients
FROM transfusion_findings LEFT JOIN hospitals USING (hospital)
GROUP BY ROLLUP (region_name, hospital, ward)
HAVING count(*) > 0
