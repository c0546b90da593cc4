-- uses: logs
SELECT user_id, value_prop, pay_count, pay_sum FROM history WHERE pay_count > 0
