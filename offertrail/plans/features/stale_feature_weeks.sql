-- uses: loads
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY log_name, source_file ORDER BY load_timestamp) AS n
    FROM (
        SELECT 'prints' AS log_name, * FROM print_loads
        UNION ALL BY NAME
        SELECT 'taps' AS log_name, * FROM tap_loads
        UNION ALL BY NAME
        SELECT 'pays' AS log_name, * RENAME (pay_date AS day) FROM pay_loads
    )
),
newer AS (SELECT * EXCLUDE (load_timestamp) RENAME (day AS day_text) FROM numbered),
older AS (SELECT * REPLACE (n + 1 AS n) FROM newer),
changed AS (
    SELECT *, true AS is_added FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL
    SELECT *, false FROM (FROM older EXCEPT ALL FROM newer)
),
affected AS (
    SELECT *, date_trunc('week', day + unnest([0, 7, 14, 21]))::DATE AS week_start
    FROM changed
    JOIN (SELECT DISTINCT log_name, source_file, n, load_timestamp FROM numbered)
    USING (log_name, source_file, n)
    JOIN (SELECT DISTINCT day_text, day FROM archive) USING (day_text)
    WHERE load_timestamp >= TIMESTAMP '2020-11-30 12:00:00'
)
SELECT week_start, count(*) FILTER (is_added) AS added_rows,
       count(*) FILTER (NOT is_added) AS removed_rows, max(load_timestamp) AS last_changed
FROM affected
WHERE week_start <= DATE '2020-11-30'
GROUP BY week_start
