-- uses: logs
SELECT day, value_prop, count(*) FILTER (log_name = 'prints') AS views,
       count(*) FILTER (log_name = 'taps') AS tap_count,
       count(*) FILTER (log_name = 'pays') AS pay_count, coalesce(sum(total), 0) AS pay_sum
FROM logged
WHERE day IS NOT NULL AND value_prop IS NOT NULL
GROUP BY ALL
