WITH cut AS (
    SELECT hospital, history, lab, string_split(history, lab || ' = ') AS parts
    FROM (SELECT *, unnest(['HGB', 'PLT', 'aPTT', 'PT', 'INR']) AS lab FROM transfusions)
), placed AS (
    SELECT *,
        list_filter(range(2, len(parts) + 1), lambda i: regexp_matches(parts[i], '^\d')) AS places
    FROM cut
)
SELECT hospital, lab,
    count(*) FILTER (contains(history, lab)) AS mentioned,
    count(*) FILTER (len(places) > 0) AS with_value,
    count(*) FILTER (regexp_matches(parts[places[1]], '^\d+,\d')) AS comma_cut,
    count(*) FILTER (regexp_matches(parts[places[1] - 1], '[A-Za-z]$')) AS inside_word,
    count(*) FILTER (len(places) > 1) AS several_values
FROM placed
GROUP BY ALL
