-- uses: logs
SELECT user_id, 'last-3' AS week_prints, value_prop, views FROM history WHERE views > 0
