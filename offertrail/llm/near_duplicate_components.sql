WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT DISTINCT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, a.doc_id, a.size, b.row_no, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT one AS doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id
FROM split
LEFT JOIN (SELECT DISTINCT row_no, size FROM sized) USING (row_no)
LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
