-- uses: logs
SELECT day AS pay_date, user_id, value_prop, total, count(*) AS copies,
       sum(total) - total AS surplus_amount
FROM paid
WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND total IS NOT NULL
GROUP BY day, user_id, value_prop, total
HAVING copies > 1
