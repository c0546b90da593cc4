-- uses: logs
SELECT user_id, value_prop, clicks FROM history WHERE views > 0
