-- uses: logs
SELECT user_id, value_prop, count(*) AS pay_count, coalesce(sum(total), 0) AS pay_sum
FROM paid
WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
GROUP BY ALL
