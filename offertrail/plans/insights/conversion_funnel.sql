-- uses: logs
WITH viewers AS (
    SELECT user_id, value_prop, min(day) FILTER (clicks > 0) AS first_click
    FROM daily
    WHERE views > 0
    GROUP BY ALL
),
journeys AS (
    SELECT *,
           (
               SELECT min(day) FROM paid p
               WHERE p.user_id = v.user_id AND p.value_prop = v.value_prop AND day >= first_click
           ) - first_click AS wait
    FROM viewers v
)
SELECT value_prop, count(*) AS viewers, count(first_click) AS clickers, count(wait) AS payers,
       median(wait) AS median_days_to_pay
FROM journeys
GROUP BY value_prop
