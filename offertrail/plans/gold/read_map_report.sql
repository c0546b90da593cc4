-- uses: logs
SELECT user_id, value_prop, views, clicks, pay_count, pay_sum
FROM (SELECT user_id, value_prop, views, clicks FROM history WHERE views > 0)
FULL JOIN (SELECT user_id, value_prop, pay_count, pay_sum FROM history WHERE pay_count > 0)
USING (user_id, value_prop)
