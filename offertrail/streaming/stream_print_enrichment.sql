-- uses: logs
WITH fixed AS (
    SELECT user_id, value_prop, sum(views) AS views, sum(clicks) AS clicks,
           sum(pay_count) AS pay_count, sum(pay_sum) AS pay_sum
    FROM daily
    WHERE day BETWEEN DATE '2020-11-09' AND DATE '2020-11-29'
    GROUP BY ALL
)
SELECT day, user_id, position, value_prop, coalesce(views, 0)::BIGINT AS views,
       coalesce(clicks, 0)::BIGINT AS clicks, coalesce(pay_count, 0)::BIGINT AS pay_count,
       coalesce(pay_sum, 0) AS pay_sum
FROM shown
LEFT JOIN fixed USING (user_id, value_prop)
WHERE day BETWEEN DATE '2020-11-30' AND DATE '2020-12-06'
