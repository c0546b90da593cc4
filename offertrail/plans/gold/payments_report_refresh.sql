-- uses: loads
WITH seen_earlier AS (
    FROM archive
    WHERE log_name = 'pays' AND load_timestamp < TIMESTAMP '2020-11-24'
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY source_file)
),
old_report AS (
    SELECT user_id, value_prop, count(*) AS old_count, coalesce(sum(total), 0) AS old_sum
    FROM seen_earlier
    WHERE day BETWEEN DATE '2020-11-02' AND DATE '2020-11-22'
    GROUP BY ALL
),
new_report AS (
    SELECT user_id, value_prop, count(*) AS new_count, coalesce(sum(total), 0) AS new_sum
    FROM archive
    WHERE log_name = 'pays' AND is_current AND day BETWEEN DATE '2020-11-09' AND DATE '2020-11-29'
    GROUP BY ALL
)
SELECT user_id, value_prop,
       CASE WHEN old_count IS NULL THEN 'insert'
            WHEN new_count IS NULL THEN 'delete'
            WHEN old_count <> new_count OR old_sum <> new_sum THEN 'update'
            ELSE 'keep' END AS action,
       old_count, old_sum, new_count, new_sum
FROM old_report
FULL JOIN new_report USING (user_id, value_prop)
WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
