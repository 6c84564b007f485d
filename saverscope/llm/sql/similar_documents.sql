WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM positions
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
),
shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no != b.row_no
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON row_no = one
)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE one = texts.row_no) AS n_links
FROM texts LEFT JOIN sizes USING (row_no)
