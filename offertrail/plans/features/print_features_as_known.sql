-- uses: loads
WITH shown AS (
    FROM archive
    WHERE log_name = 'prints' AND is_current AND status <> 'unparseable' AND day IS NOT NULL
),
targets AS (
    SELECT DISTINCT day, user_id, value_prop
    FROM shown
    WHERE day >= (SELECT date_trunc('week', max(day)) FROM shown)
      AND user_id IS NOT NULL AND value_prop IS NOT NULL
),
known_loads AS (
    SELECT d.day, source_file, max(load_timestamp) AS load_timestamp
    FROM (SELECT DISTINCT day FROM targets) d
    JOIN pay_loads ON load_timestamp < d.day + INTERVAL 12 HOUR
    GROUP BY ALL
)
SELECT t.*, count(*) FILTER (p.is_current) AS pays_3w,
       coalesce(sum(p.total) FILTER (p.is_current), 0) AS amount_3w,
       count(k.day) AS known_pays_3w,
       coalesce(sum(p.total) FILTER (k.day IS NOT NULL), 0) AS known_amount_3w
FROM targets t
LEFT JOIN archive p
  ON p.log_name = 'pays' AND p.user_id = t.user_id AND p.value_prop = t.value_prop
 AND t.day - p.day BETWEEN 1 AND 21
LEFT JOIN known_loads k
  ON k.day = t.day AND k.source_file = p.source_file AND k.load_timestamp = p.load_timestamp
GROUP BY t.day, t.user_id, t.value_prop
