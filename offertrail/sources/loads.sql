-- Each distinct event text as tokens: whole strings, and single other characters.
event_tokens AS (
    SELECT event_data,
           regexp_extract_all(event_data, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\S$$) AS tokens
    FROM (SELECT event_data FROM print_loads UNION SELECT event_data FROM tap_loads)
),
-- A text is a dict literal if folding its values into # leaves one flat dict. Lists and dicts
-- are folded three levels deep.
event_shapes AS (
    SELECT *,
           list_reduce(
               [$$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?|None|True|False$$]
               || repeat(['\[(#,)*#?\]|\{(#:#,)*(#:#)?\}'], 3),
               lambda shape, pattern: regexp_replace(shape, pattern, '#', 'g'),
               array_to_string(tokens[2:-2], '')
           ) AS shape,
           list_max([
               place
               FOR place IN range(1, len(tokens))
               IF tokens[place][2:-2] = 'value_prop' AND tokens[place + 1] = ':'
                  AND len([t FOR t IN tokens[:place] IF t = '{'])
                      = len([t FOR t IN tokens[:place] IF t = '}']) + 1
           ]) AS key_place
    FROM event_tokens
),
event_fields AS (
    SELECT event_data,
           CASE WHEN event_data IS NULL THEN 'absent'
                WHEN (tokens[1] = '{' AND tokens[-1] = '}'
                      AND regexp_full_match(coalesce(shape, ''), '(#:#,)*(#:#)?')) IS NOT TRUE
                THEN 'unparseable'
                WHEN tokens[key_place + 2][1] IN ('''', '"') THEN 'ok'
                ELSE 'missing' END AS status,
           regexp_replace(tokens[key_place + 2][2:-2], $$\\(['"\\])$$, '\1', 'g') AS found
    FROM event_shapes
),
-- Every row of every load.
archive AS (
    SELECT *,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') AND day_text >= '0001'
                THEN try_cast(day_text AS DATE) END AS day,
           load_timestamp = max(load_timestamp) OVER (PARTITION BY log_name, source_file)
               AS is_current
    FROM (
        SELECT log_name, source_file, load_timestamp, day AS day_text, user_id,
               if(status = 'ok', found, NULL) AS value_prop, NULL::DECIMAL(18, 2) AS total, status
        FROM (
            SELECT 'prints' AS log_name, * FROM print_loads
            UNION ALL
            SELECT 'taps', * FROM tap_loads
        ) l
        JOIN event_fields f ON f.event_data IS NOT DISTINCT FROM l.event_data
        UNION ALL
        SELECT 'pays', source_file, load_timestamp, pay_date, user_id, value_prop, total, 'absent'
        FROM pay_loads
    )
)
