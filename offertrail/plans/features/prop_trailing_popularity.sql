-- uses: logs
SELECT d.day, d.value_prop, count(s.day) AS views_3w,
       coalesce(sum(s.clicked), 0)::BIGINT AS clicks_3w, count(DISTINCT s.user_id) AS viewers_3w
FROM (SELECT DISTINCT day, value_prop FROM shown WHERE value_prop IS NOT NULL) d
LEFT JOIN shown s ON s.value_prop = d.value_prop AND s.day >= d.day - 21 AND s.day < d.day
GROUP BY ALL
