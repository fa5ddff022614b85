-- uses: counted_records
SELECT hospital, date_trunc('month', issue_time)::DATE AS issue_month,
    sum(COLUMNS('^(?:red_cell|platelet|plasma|all)_'))::BIGINT,
    count(DISTINCT patient_id) AS patients
FROM counted_records
GROUP BY hospital, issue_month
