-- uses: loads
SELECT day, user_id, value_prop, count(*) FILTER (log_name = 'prints') AS views,
       if(bool_or(log_name = 'taps'), views, 0) AS clicks,
       count(*) FILTER (log_name = 'pays') AS pay_count, coalesce(sum(total), 0) AS pay_sum
FROM archive
WHERE is_current AND day IS NOT NULL AND user_id IS NOT NULL AND value_prop IS NOT NULL
GROUP BY day, user_id, value_prop
HAVING bool_or(log_name <> 'taps')
