-- uses: landing
WITH RECURSIVE members AS (
    SELECT delivery, file_name, NULL::VARCHAR AS field, record AS member
    FROM json_records
    WHERE record IS NOT NULL
    UNION ALL
    SELECT delivery, file_name, concat_ws('.', field, name), member -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members)
),
typed AS (
    SELECT delivery, file_name, field,
           CASE WHEN regexp_full_match(member::VARCHAR, '-?\d+') THEN 'integer'
                WHEN json_type(member) = 'DOUBLE' THEN 'decimal'
                WHEN json_type(member) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(member)) END AS kind
    FROM members
    WHERE json_type(member) NOT IN ('OBJECT', 'NULL') AND member::VARCHAR <> '""'
    UNION ALL
    SELECT delivery, file_name, field,
           CASE WHEN regexp_full_match(cell, '-?\d+') THEN 'integer'
                WHEN regexp_full_match(cell, '-?\d+\.\d+') THEN 'decimal'
                ELSE 'string' END
    FROM (SELECT *, unnest(header) AS field, unnest(cells) AS cell FROM csv_records WHERE is_whole)
    WHERE cell <> ''
),
counted AS (
    SELECT file_name, field, kind, count(*) AS n, min(delivery) AS delivery FROM typed GROUP BY ALL
)
SELECT file_name, field, sum(n)::BIGINT AS value_count,
       first(kind ORDER BY n DESC, kind) AS usual_type,
       CASE WHEN count(*) = 1 THEN min(kind)
            WHEN list(kind ORDER BY kind) = ['decimal', 'integer'] THEN 'decimal'
            ELSE 'string' END AS inferred_type,
       min(delivery) AS first_delivery
FROM counted
GROUP BY file_name, field
