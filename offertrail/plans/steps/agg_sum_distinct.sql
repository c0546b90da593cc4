-- uses: logs, period_payments
SELECT user_id, week_prints, value_prop, coalesce(sum(DISTINCT total), 0) AS pay_sum
FROM period_payments
GROUP BY ALL
