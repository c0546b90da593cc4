WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_file ORDER BY load_timestamp) AS load_no
    FROM pay_loads
),
newer AS (SELECT * EXCLUDE (load_timestamp) FROM numbered),
older AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM newer),
changed AS (
    SELECT *, 'insert' AS change_type FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL
    SELECT *, 'delete' FROM (FROM older EXCEPT ALL FROM newer)
)
SELECT source_file, load_timestamp, pay_date, total, user_id, value_prop, change_type,
       count(*) AS copies
FROM changed
JOIN (SELECT DISTINCT source_file, load_no, load_timestamp FROM numbered)
USING (source_file, load_no)
GROUP BY ALL
