WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customerno ORDER BY booked_at, line_id) AS moved
    FROM invoice_lines
    WHERE booked_at IS NOT NULL AND customerno <> '' AND state <> ''
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (
        PARTITION BY customerno ORDER BY booked_at, line_id) AS period_no
    FROM marked
)
SELECT customerno, period_no, state, min(booked_at) AS valid_from,
    lead(min(booked_at)) OVER (PARTITION BY customerno ORDER BY period_no) AS valid_to,
    count(*) AS lines
FROM numbered
GROUP BY customerno, period_no, state
