-- uses: logs
WITH totals AS (
    SELECT t.user_id, t.day, d.value_prop, sum(views)::BIGINT AS views_3w,
           sum(clicks)::BIGINT AS clicks_3w, sum(pay_count)::BIGINT AS pays_3w,
           sum(pay_sum) AS amount_3w
    FROM (SELECT DISTINCT user_id, day FROM daily WHERE days_in >= 0 AND views > 0) t
    JOIN daily d ON d.user_id = t.user_id AND t.day - d.day BETWEEN 1 AND 21
    GROUP BY ALL
)
SELECT user_id, day, value_prop, coalesce(views > 0, false) AS shown,
       views_3w, clicks_3w, pays_3w, amount_3w
FROM totals
LEFT JOIN daily USING (user_id, day, value_prop)
