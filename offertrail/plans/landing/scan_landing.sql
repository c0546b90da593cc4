WITH files AS (
    SELECT delivery, file_name,
           coalesce(nullif(regexp_extract(file_name, '^[^/]*\.(json|csv)$', 1), ''), 'skipped')
               AS route,
           if(route = 'skipped', NULL, regexp_replace(file_name, '\.(json|csv)$', ''))
               AS table_name,
           count(*) FILTER (trim(line_text, ' ') <> '') AS filled,
           count(*) FILTER (trim(line_text, ' ') <> '' AND line_no > 1) AS filled_below_header
    FROM landing_lines
    GROUP BY delivery, file_name
)
SELECT delivery, file_name, route, table_name,
       CASE route WHEN 'json' THEN filled WHEN 'csv' THEN filled_below_header ELSE 0 END AS records,
       EXISTS (
           FROM files o
           WHERE o.delivery = f.delivery AND o.table_name = f.table_name
             AND o.file_name <> f.file_name
       ) AS clash,
       (
           SELECT count(DISTINCT table_name) = 3
           FROM files o
           WHERE o.delivery = f.delivery AND table_name IN ('prints', 'taps', 'pays')
       ) AS delivery_complete
FROM files f
