-- uses: logs
SELECT user_id, value_prop, pay_count FROM history WHERE pay_count > 0
