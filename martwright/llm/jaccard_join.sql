WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT s.doc_id, s.other FROM shared s JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, count(*) AS group_size
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
