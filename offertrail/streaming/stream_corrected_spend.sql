-- uses: loads
SELECT day AS pay_date, value_prop, count(*) AS pay_count, coalesce(sum(total), 0) AS pay_sum
FROM archive
WHERE log_name = 'pays' AND is_current AND day IS NOT NULL AND value_prop IS NOT NULL
GROUP BY ALL
