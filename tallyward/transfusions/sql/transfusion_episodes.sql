-- uses: counted_records
WITH marked AS (
    SELECT *, coalesce(issue_time > INTERVAL 24 HOUR + lag(issue_time) OVER (
        PARTITION BY hospital, patient_id ORDER BY issue_time), true) AS opens
    FROM counted_records
    WHERE patient_id IS NOT NULL AND issue_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY hospital, patient_id ORDER BY issue_time) AS episode_no
    FROM marked
)
SELECT hospital, patient_id, episode_no, min(issue_time) AS started_at,
    max(issue_time) AS ended_at, count(*) AS units,
    count(*) FILTER (all_off_indication + all_no_evidence + all_stale > 0) AS flagged_units
FROM numbered
GROUP BY ALL
