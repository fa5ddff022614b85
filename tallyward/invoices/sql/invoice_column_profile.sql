WITH counted AS (
    SELECT column_name, value, count(*) AS copies
    FROM (SELECT * EXCLUDE (line_id, booked_at) FROM invoice_lines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(copies) FILTER (value = ''), 0)::BIGINT AS empty_values,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_chars,
    max(strlen(value))::INTEGER AS max_bytes,
    any_value(value ORDER BY copies DESC, value) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_rows
FROM counted
GROUP BY column_name
