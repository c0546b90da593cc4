-- uses: logs, wide
SELECT user_id, value_prop, coalesce(views, 0) AS views, coalesce(clicks, 0) AS clicks,
       coalesce(pay_count, 0) AS pay_count, coalesce(pay_sum, 0) AS pay_sum
FROM wide_views
FULL JOIN wide_payments USING (user_id, value_prop)
