-- uses: logs
SELECT t.day, t.user_id, t.value_prop,
       (t.day - max(e.day) FILTER (e.views > 0))::INTEGER AS days_since_view,
       (t.day - max(e.day) FILTER (e.clicks > 0))::INTEGER AS days_since_click,
       (t.day - max(e.day) FILTER (e.pay_count > 0))::INTEGER AS days_since_pay,
       first(e.pay_sum ORDER BY e.day DESC) FILTER (e.pay_count > 0) AS last_pay_amount
FROM daily t
LEFT JOIN daily e ON e.user_id = t.user_id AND e.value_prop = t.value_prop AND e.day < t.day
WHERE t.days_in >= 0 AND t.views > 0
GROUP BY t.day, t.user_id, t.value_prop
