-- uses: prepared_lines
WITH stated AS (
    SELECT customerno, session_no, line_id,
        unnest(['state', 'gender', 'name_surname']) AS attribute,
        unnest([state, gender, name_surname]) AS value
    FROM prepared_lines
), compared AS (
    SELECT *,
        first(value) OVER (
            PARTITION BY customerno, attribute ORDER BY session_no, line_id) AS shown_value,
        count(*) OVER (PARTITION BY customerno, attribute, value) AS lines
    FROM stated
    WHERE customerno IS NOT NULL AND value IS NOT NULL
)
SELECT customerno, attribute, count(DISTINCT value) AS distinct_values, shown_value,
    first(value ORDER BY lines DESC, value) AS commonest_value,
    count(*) FILTER (value <> shown_value) AS disagreeing_lines
FROM compared
GROUP BY customerno, attribute, shown_value
HAVING distinct_values > 1
