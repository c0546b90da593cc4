WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
-- The 50 words from each word on, where the document has that many.
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT row_no, place, word, coalesce(first_id < doc_id, false) AS starts_repeat
    FROM windows
    LEFT JOIN (SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY ALL) USING (passage)
),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split
LEFT JOIN (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept
    GROUP BY row_no
) USING (row_no)
