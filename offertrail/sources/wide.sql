-- Every print of any date beside the taps, and then the payments, of its user and day.
with_taps AS (
    SELECT s.user_id, s.day, s.value_prop AS value_prop_prints, t.value_prop AS value_prop_taps
    FROM shown s
    LEFT JOIN tapped t ON t.user_id IS NOT DISTINCT FROM s.user_id AND t.day = s.day
),
with_payments AS (
    SELECT s.*, p.value_prop AS value_prop_pays, p.total
    FROM with_taps s
    LEFT JOIN paid p ON p.user_id IS NOT DISTINCT FROM s.user_id AND p.day = s.day
),
wide AS (
    SELECT day AS day_prints, user_id, if(day >= (FROM anchor), 'last', 'last-3') AS week_prints,
           value_prop_prints, value_prop_taps, value_prop_pays,
           coalesce(value_prop_prints = value_prop_taps, false)::INTEGER AS clicked, total
    FROM with_payments
    WHERE day >= (FROM anchor) - 21
),
wide_views AS (
    SELECT user_id, value_prop_prints AS value_prop, count(*) AS views,
           sum(clicked)::BIGINT AS clicks
    FROM wide
    WHERE week_prints = 'last-3' AND user_id IS NOT NULL AND value_prop_prints IS NOT NULL
    GROUP BY ALL
),
wide_payments AS (
    SELECT user_id, value_prop_pays AS value_prop, count(DISTINCT total) AS pay_count,
           coalesce(sum(DISTINCT total), 0) AS pay_sum
    FROM wide
    WHERE week_prints = 'last-3' AND user_id IS NOT NULL AND value_prop_pays IS NOT NULL
    GROUP BY ALL
)
