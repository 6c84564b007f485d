WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
phrases AS (
    SELECT row_no, place, list(word) OVER ahead AS phrase
    FROM positions
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT row_no, place FROM phrases
    WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(5) AS steps(step)
    GROUP BY row_no
),
lines AS (
    SELECT *, list_filter(string_split(text, chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(covered.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM lines LEFT JOIN covered USING (row_no)
