-- The measures over the 21 days before each day of each user and offer.
trailing_totals AS (
    SELECT d.user_id, d.value_prop, d.day, sum(e.views) AS views, sum(e.clicks) AS clicks,
           sum(e.pay_count) AS pay_count, sum(e.pay_sum) AS pay_sum
    FROM daily d
    JOIN daily e
      ON e.user_id = d.user_id AND e.value_prop = d.value_prop AND d.day - e.day BETWEEN 1 AND 21
    GROUP BY ALL
),
featured AS (
    SELECT s.*, coalesce(t.views, 0)::BIGINT AS views_3w,
           coalesce(t.clicks, 0)::BIGINT AS clicks_3w, coalesce(t.pay_count, 0)::BIGINT AS pays_3w,
           coalesce(t.pay_sum, 0) AS amount_3w
    FROM shown s
    LEFT JOIN trailing_totals t
      ON t.user_id = s.user_id AND t.value_prop = s.value_prop AND t.day = s.day
)
