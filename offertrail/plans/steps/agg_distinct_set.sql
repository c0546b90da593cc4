-- uses: logs, period_payments
SELECT DISTINCT user_id, week_prints, value_prop,
       (dense_rank() OVER (PARTITION BY user_id, week_prints, value_prop ORDER BY total) - 1)
           ::INTEGER AS place,
       total
FROM period_payments
WHERE total IS NOT NULL
