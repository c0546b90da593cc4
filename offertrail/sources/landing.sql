-- The cells of every line of every CSV file that is read.
csv_lines AS (
    SELECT *,
           [
               if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS cells,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"][^,]*)?,)+') AS is_quoted_right
    FROM landing_lines
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
),
csv_records AS (
    SELECT l.*, h.cells AS header,
           coalesce(l.is_quoted_right AND len(l.cells) = len(h.cells), false) AS is_whole
    FROM csv_lines l
    LEFT JOIN csv_lines h
      ON h.delivery = l.delivery AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no > 1 AND trim(l.line_text, ' ') <> ''
),
json_records AS (
    SELECT *,
           CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT'
                THEN try_cast(line_text AS JSON) END AS record
    FROM landing_lines
    WHERE file_name LIKE '%.json' AND file_name NOT LIKE '%/%' AND trim(line_text, ' ') <> ''
),
-- The fields of the three logs as written. Numbers in JSON keep any quotes around them.
written AS (
    SELECT delivery, file_name, line_no, line_text,
           record IS NOT NULL
               AND regexp_matches(coalesce((record -> 'event_data')::VARCHAR, 'null'),
                                  '^(\{|null$|""$)') AS is_whole,
           nullif(record ->> 'day', '') AS day_text,
           nullif(nullif((record -> '$.event_data.position')::VARCHAR, 'null'), '""') AS position,
           nullif(record ->> '$.event_data.value_prop', '') AS value_prop,
           nullif(nullif((record -> 'user_id')::VARCHAR, 'null'), '""') AS user_id,
           NULL AS total
    FROM json_records
    WHERE file_name IN ('prints.json', 'taps.json')
    UNION ALL
    SELECT delivery, file_name, line_no, line_text, is_whole,
           nullif(cells[list_position(header, 'pay_date')], ''),
           NULL,
           nullif(cells[list_position(header, 'value_prop')], ''),
           nullif(cells[list_position(header, 'user_id')], ''),
           nullif(cells[list_position(header, 'total')], '')
    FROM csv_records
    WHERE file_name = 'pays.csv'
),
landed AS (
    SELECT * REPLACE (try_cast(position AS BIGINT) AS position,
                      try_cast(user_id AS BIGINT) AS user_id,
                      try_cast(total AS DECIMAL(18, 2)) AS total),
           split_part(file_name, '.', 1) AS log_name,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') AND day_text >= '0001'
                THEN try_cast(day_text AS DATE) END AS day,
           CASE WHEN NOT is_whole THEN 'malformed'
                WHEN NOT regexp_full_match(w.user_id, '[+-]?\d+')
                  OR NOT regexp_full_match(w.position, '-?\d+')
                  OR NOT regexp_full_match(w.total, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN 'bad_number' END AS fault
    FROM written w
)
