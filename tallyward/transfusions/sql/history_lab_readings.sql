-- Looks at every ' = ' of a history, with the whole text before and after it.
WITH cuts AS (
    SELECT hospital, patient_id, parts, unnest(range(1, len(parts))) AS cut
    FROM (SELECT *, string_split(history, ' = ') AS parts FROM transfusions)
    WHERE patient_id IS NOT NULL
), places AS (
    SELECT hospital, patient_id,
        regexp_extract(parts[cut], '(HGB|PLT|aPTT|PT|INR)$') AS lab,
        regexp_extract_all(array_to_string(parts[:cut], ' = '), '\d+\.\d+\.\d+ \d+:\d+')[-1]
            AS stamp,
        regexp_extract(parts[cut + 1], '^\d+(\.\d+)?') AS digits
    FROM cuts
)
SELECT hospital, patient_id, lab,
    CASE WHEN regexp_full_match(stamp, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d')
        THEN try_strptime(stamp, '%d.%m.%Y %H:%M') END AS measured_at,
    digits::DOUBLE AS lab_value,
    count(*) AS mentions
FROM places
WHERE lab <> '' AND digits <> ''
GROUP BY ALL
