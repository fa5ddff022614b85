-- uses: upper_case_lines
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT * REPLACE (
        LINE_ID::VARCHAR AS LINE_ID,
        replace(strftime(BOOKED_AT, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS BOOKED_AT)
    FROM upper_case_lines
    WHERE BOOKED_AT > TIMESTAMP '2012-12-12 00:00:00'
)
