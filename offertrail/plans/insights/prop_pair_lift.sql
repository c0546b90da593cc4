-- uses: logs
WITH clickers AS (
    SELECT *, count(*) OVER (PARTITION BY value_prop) AS n
    FROM (SELECT DISTINCT user_id, value_prop FROM daily WHERE clicks > 0)
)
SELECT a.value_prop AS prop_a, b.value_prop AS prop_b, a.n AS clickers_a, b.n AS clickers_b,
       count(*) AS clickers_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM clickers) / (a.n * b.n) AS lift
FROM clickers a
JOIN clickers b ON a.user_id = b.user_id AND a.value_prop < b.value_prop
GROUP BY prop_a, prop_b, a.n, b.n
