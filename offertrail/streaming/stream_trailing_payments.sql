-- uses: logs
SELECT week_start, user_id, value_prop, count(*) AS pay_count, coalesce(sum(total), 0) AS pay_sum
FROM (SELECT *, day + unnest(range(1, 22))::INTEGER AS week_start FROM paid)
WHERE isodow(week_start) = 1 AND user_id IS NOT NULL AND value_prop IS NOT NULL
GROUP BY ALL
