-- uses: logs, wide
WITH users AS (
    SELECT day, user_id, count(*) FILTER (NOT is_wide) AS prints, count(*) FILTER (is_wide) AS n
    FROM (
        SELECT day_prints AS day, user_id, true AS is_wide FROM wide
        UNION ALL
        SELECT day, user_id, false FROM shown WHERE day >= (FROM anchor) - 21
    )
    GROUP BY ALL
)
SELECT day, sum(prints)::BIGINT AS print_count, sum(n)::BIGINT AS wide_rows,
       count(*) FILTER (n > prints) AS inflated_users,
       first(user_id ORDER BY n DESC, user_id NULLS LAST) AS top_user_id, max(n) AS top_user_rows
FROM users
GROUP BY day
