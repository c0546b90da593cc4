-- uses: logs, period_payments
SELECT user_id, week_prints, value_prop, count(DISTINCT total) AS pay_count
FROM period_payments
GROUP BY ALL
