-- uses: logs
SELECT user_id, value_prop, views
FROM history
WHERE views > 0
QUALIFY dense_rank() OVER (ORDER BY user_id) <= 5
