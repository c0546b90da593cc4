-- uses: landing
WITH RECURSIVE members AS (
    SELECT delivery, file_name, NULL::VARCHAR AS field, record AS member
    FROM json_records
    WHERE record IS NOT NULL AND file_name NOT IN ('prints.json', 'taps.json', 'pays.json')
    UNION ALL
    SELECT delivery, file_name, child.field, child.member
    FROM (
        SELECT delivery, file_name,
               unnest(
                   [
                       {field: concat_ws('.', field, key), member: member -> ('$."' || key || '"')}
                       FOR key IN json_keys(member)
                   ]
                   || [{field: field || '[]', member: one} FOR one IN json_extract(member, '$[*]')]
               ) AS child
        FROM members
    )
),
found AS (
    SELECT delivery, file_name, field, member ->> '$' AS text,
           regexp_matches(member::VARCHAR, '^-?\d') AS is_number,
           json_type(member) = 'BOOLEAN' AS is_flag
    FROM members
    WHERE json_type(member) NOT IN ('OBJECT', 'ARRAY', 'NULL')
    UNION ALL
    SELECT delivery, file_name, field, cell, regexp_full_match(cell, '-?\d+(\.\d+)?'), false
    FROM (SELECT *, unnest(header) AS field, unnest(cells) AS cell FROM csv_records WHERE is_whole)
    WHERE file_name NOT IN ('prints.csv', 'taps.csv', 'pays.csv')
),
typed AS (
    SELECT *,
           CASE WHEN bool_and(is_number AND regexp_full_match(text, '-?\d+')
                              AND try_cast(text AS BIGINT) IS NOT NULL) OVER own THEN 'bigint'
                WHEN bool_and(is_number) OVER own THEN 'double'
                WHEN bool_and(is_flag) OVER own THEN 'boolean'
                ELSE 'string' END AS stored_type
    FROM found
    WHERE text <> ''
    WINDOW own AS (PARTITION BY file_name, field)
)
SELECT delivery, file_name AS source_file, field, stored_type,
       if(stored_type = 'bigint', try_cast(text AS BIGINT), NULL) AS bigint_value,
       if(stored_type = 'double', try_cast(text AS DOUBLE), NULL) AS double_value,
       if(stored_type = 'boolean', try_cast(text AS BOOLEAN), NULL) AS boolean_value,
       if(stored_type = 'string', text, NULL) AS string_value
FROM typed
