-- uses: prepared_lines
SELECT session_no, count(DISTINCT [customerno, date_tag]) AS sessions, count(*) AS lines,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM prepared_lines
GROUP BY session_no
HAVING sessions > 1
