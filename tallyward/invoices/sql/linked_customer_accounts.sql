-- uses: prepared_lines
WITH RECURSIVE identities AS (
    SELECT DISTINCT customerno, trim(name_surname, ' ') AS name, birth_date::DATE AS born
    FROM prepared_lines
    WHERE customerno IS NOT NULL AND name <> '' AND born <> DATE '1900-01-01'
), reached (customerno, reached_from) AS (
    SELECT DISTINCT customerno, customerno FROM prepared_lines WHERE customerno IS NOT NULL
    UNION
    SELECT other.customerno, reached_from
    FROM reached
    JOIN identities own USING (customerno)
    JOIN identities other USING (name, born)
    WHERE other.customerno > reached_from
)
SELECT customerno, min(reached_from) AS group_customerno,
    count(*) OVER (PARTITION BY min(reached_from)) AS group_size
FROM reached
GROUP BY customerno
