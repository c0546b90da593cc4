-- uses: logs, period_payments
SELECT row_number() OVER (ORDER BY user_id, week_prints, value_prop) AS row_no,
       user_id, week_prints, value_prop,
       coalesce(string_agg(total::VARCHAR, ',' ORDER BY total), '') AS amounts
FROM (SELECT DISTINCT * FROM period_payments)
GROUP BY user_id, week_prints, value_prop
