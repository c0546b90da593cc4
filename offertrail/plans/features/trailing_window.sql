-- uses: logs, features
SELECT d.* EXCLUDE (days_in), coalesce(t.views, 0)::BIGINT AS views_3w,
       coalesce(t.clicks, 0)::BIGINT AS clicks_3w, coalesce(t.pay_count, 0)::BIGINT AS pays_3w,
       coalesce(t.pay_sum, 0) AS amount_3w
FROM daily d
LEFT JOIN trailing_totals t USING (user_id, value_prop, day)
