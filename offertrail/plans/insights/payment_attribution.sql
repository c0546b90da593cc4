-- uses: logs
WITH touches AS (
    SELECT p.user_id, p.value_prop, p.day, s.day AS touch_day, s.clicks > 0 AS is_click
    FROM daily p
    JOIN daily s
      ON s.user_id = p.user_id AND s.value_prop = p.value_prop AND p.day - s.day BETWEEN 0 AND 21
    WHERE p.pay_count > 0 AND s.views > 0
    QUALIFY row_number() OVER (
        PARTITION BY p.user_id, p.value_prop, p.day ORDER BY is_click DESC, touch_day DESC
    ) = 1
)
SELECT day AS pay_date, user_id, value_prop, total,
       CASE is_click WHEN true THEN 'click' WHEN false THEN 'view' ELSE 'none' END AS credited_to,
       touch_day, (day - touch_day)::INTEGER AS lag_days
FROM paid
LEFT JOIN touches USING (user_id, value_prop, day)
