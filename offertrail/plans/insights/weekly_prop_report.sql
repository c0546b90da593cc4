-- uses: logs
WITH weeks AS (
    SELECT date_trunc('week', day)::DATE AS monday, value_prop, sum(m.views)::BIGINT AS views,
           count(DISTINCT user_id) FILTER (m.views = 1) AS viewers,
           sum(m.clicks)::BIGINT AS clicks, sum(m.clicks) / nullif(sum(m.views), 0) AS click_rate,
           sum(pay_count)::BIGINT AS pay_count, sum(pay_sum) AS pay_sum
    FROM measured m
    WHERE value_prop IS NOT NULL
    GROUP BY ALL
)
SELECT isoyear(w.monday)::INTEGER AS iso_year, week(w.monday)::INTEGER AS iso_week,
       w.* EXCLUDE (monday), w.views - coalesce(b.views, 0) AS views_change
FROM weeks w
LEFT JOIN weeks b ON b.value_prop = w.value_prop AND b.monday = w.monday - 7
