-- uses: logs
WITH cohorts AS (
    SELECT user_id, value_prop, date_trunc('week', min(day))::DATE AS cohort_week
    FROM daily
    WHERE pay_count > 0
    GROUP BY ALL
),
sizes AS (SELECT value_prop, cohort_week, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT value_prop, cohort_week, ((day - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT user_id) AS payers, coalesce(sum(total), 0) AS pay_sum,
       count(DISTINCT user_id) / any_value(size) AS retention
FROM paid
JOIN cohorts USING (user_id, value_prop)
JOIN sizes USING (value_prop, cohort_week)
GROUP BY ALL
