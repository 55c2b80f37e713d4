WITH parted AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parted
),
runs AS (
    SELECT
        doc_id, place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS run
    FROM placed
),
repeated AS (
    SELECT doc_id, list(range(place, place + 5)) AS places
    FROM runs
    WHERE len(run) = 5
    GROUP BY doc_id, run
    HAVING count(*) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(flatten(places)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(symbols) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parted
LEFT JOIN covered USING (doc_id)
