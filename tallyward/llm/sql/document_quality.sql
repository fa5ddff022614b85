WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS spelled
    FROM texts
),
twice AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM twice)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) <= 25 * n_words
           AND 100 * len(list_filter(words, lambda w: NOT regexp_matches(w, '\pL'))) <= 40 * n_words
           AND 100 * len(list_filter(words, lambda w: regexp_full_match(w, '\p{Lu}{2}\P{Ll}*'))) <= 60 * n_words
           AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
