-- uses: logs
SELECT *,
       CASE WHEN user_id IS NULL OR value_prop IS NULL THEN 'null_key'
            WHEN EXISTS (
                FROM shown s
                WHERE s.user_id = t.user_id AND s.value_prop = t.value_prop AND s.day = t.day - 1
            ) THEN 'shown_day_before'
            WHEN EXISTS (FROM shown s WHERE s.user_id = t.user_id AND s.day = t.day)
            THEN 'other_props_shown'
            ELSE 'no_prints' END AS reason
FROM (
    SELECT day, user_id, value_prop, count(*) AS tap_count
    FROM tapped
    ANTI JOIN shown USING (day, user_id, value_prop)
    GROUP BY ALL
) t
