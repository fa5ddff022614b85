-- uses: read_records
SELECT hospital, count(*) AS records,
    count(*) FILTER (received_at < issue_time) AS before_issue,
    count(*) FILTER (received_at > issue_time + INTERVAL 1 DAY) AS over_1d,
    count(*) FILTER (received_at > issue_time + INTERVAL 7 DAY) AS over_7d,
    count(*) FILTER (received_at > issue_time + INTERVAL 30 DAY) AS over_30d,
    count(*) FILTER (received_at::DATE > last_day(issue_time)) AS after_month_end,
    max(date_diff('second', issue_time, received_at)) / 86400 AS longest_days
FROM read_records
WHERE issue_time IS NOT NULL
GROUP BY hospital
