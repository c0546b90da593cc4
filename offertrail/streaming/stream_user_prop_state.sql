-- uses: logs
SELECT user_id, value_prop, last_day, sum(views)::BIGINT AS views_3w,
       sum(clicks)::BIGINT AS clicks_3w, sum(pay_count)::BIGINT AS pays_3w,
       sum(pay_sum) AS amount_3w
FROM (SELECT *, max(day) OVER (PARTITION BY user_id, value_prop) AS last_day FROM daily)
WHERE day > last_day - 21
GROUP BY ALL
