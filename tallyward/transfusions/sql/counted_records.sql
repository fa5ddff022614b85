-- What each record adds to the sixteen audit counts.
-- uses: read_records
SELECT hospital, patient_id, issue_time,
    ((red_cell AND hgb > 10) IS TRUE)::INTEGER AS red_cell_off_indication,
    (red_cell AND contains(history, 'HGB') IS NOT TRUE)::INTEGER AS red_cell_no_evidence,
    ((red_cell AND contains(history, 'HGB') AND is_old) IS TRUE)::INTEGER AS red_cell_stale,
    red_cell::INTEGER AS red_cell_total,
    ((platelet AND plt > 100) IS TRUE)::INTEGER AS platelet_off_indication,
    (platelet AND contains(history, 'PLT') IS NOT TRUE)::INTEGER AS platelet_no_evidence,
    ((platelet AND contains(history, 'PLT') AND is_old) IS TRUE)::INTEGER AS platelet_stale,
    platelet::INTEGER AS platelet_total,
    ((plasma AND inr < 1.5) IS TRUE)::INTEGER AS plasma_off_indication,
    (plasma AND contains(history, 'INR') IS NOT TRUE)::INTEGER AS plasma_no_evidence,
    ((plasma AND contains(history, 'INR') AND is_old) IS TRUE)::INTEGER AS plasma_stale,
    plasma::INTEGER AS plasma_total,
    red_cell_off_indication + platelet_off_indication + plasma_off_indication
        AS all_off_indication,
    red_cell_no_evidence + platelet_no_evidence + plasma_no_evidence AS all_no_evidence,
    red_cell_stale + platelet_stale + plasma_stale AS all_stale,
    red_cell_total + platelet_total + plasma_total AS all_total
FROM (SELECT *, age_seconds > 86400 AS is_old FROM read_records)
