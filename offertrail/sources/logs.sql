-- The three logs, flat, with a null day where the text is no strictly written date.
logged AS (
    SELECT *,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') AND day_text >= '0001'
                THEN try_cast(day_text AS DATE) END AS day
    FROM (
        SELECT 'prints' AS log_name, day AS day_text, user_id, event_data.position AS position,
               event_data.value_prop AS value_prop, NULL::DECIMAL(18, 2) AS total
        FROM prints
        UNION ALL
        SELECT 'taps', day, user_id, event_data.position, event_data.value_prop, NULL FROM taps
        UNION ALL
        SELECT 'pays', pay_date, user_id, NULL, value_prop, total FROM pays
    )
),
tapped AS (
    SELECT day, user_id, value_prop FROM logged WHERE log_name = 'taps' AND day IS NOT NULL
),
paid AS (
    SELECT day, user_id, value_prop, total FROM logged WHERE log_name = 'pays' AND day IS NOT NULL
),
shown AS (
    SELECT day, user_id, position, value_prop,
           EXISTS (
               FROM tapped t
               WHERE t.user_id = l.user_id AND t.day = l.day AND t.value_prop = l.value_prop
           )::INTEGER AS clicked
    FROM logged l
    WHERE log_name = 'prints' AND day IS NOT NULL
),
-- The Monday of the latest print's week.
anchor AS (
    SELECT date_trunc('week', max(day))::DATE AS monday FROM shown
),
-- Prints and payments as rows of the four measures. days_in counts from that Monday.
measured AS (
    SELECT *, day - (FROM anchor) AS days_in
    FROM (
        SELECT day, user_id, value_prop, 1 AS views, clicked AS clicks, 0 AS pay_count,
               0::DECIMAL(18, 2) AS pay_sum
        FROM shown
        UNION ALL
        SELECT day, user_id, value_prop, 0, 0, 1, coalesce(total, 0) FROM paid
    )
),
-- The measures of each day of each known user and offer.
daily AS (
    SELECT user_id, value_prop, day, days_in, sum(views)::BIGINT AS views,
           sum(clicks)::BIGINT AS clicks, sum(pay_count)::BIGINT AS pay_count,
           sum(pay_sum) AS pay_sum
    FROM measured
    WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
    GROUP BY ALL
),
-- The same over the three weeks before that Monday.
history AS (
    SELECT user_id, value_prop, sum(views)::BIGINT AS views, sum(clicks)::BIGINT AS clicks,
           sum(pay_count)::BIGINT AS pay_count, sum(pay_sum) AS pay_sum
    FROM daily
    WHERE days_in BETWEEN -21 AND -1
    GROUP BY ALL
)
