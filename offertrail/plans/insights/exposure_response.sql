-- uses: logs, features
SELECT value_prop,
       list_max([edge FOR edge IN [0, 1, 2, 4, 8, 16, 32] IF edge <= views_3w]) AS exposure_from,
       count(*) AS views, sum(clicked)::BIGINT AS clicks, count(DISTINCT user_id) AS users,
       avg(clicked) AS click_rate
FROM featured
WHERE day >= (FROM anchor) AND user_id IS NOT NULL AND value_prop IS NOT NULL
GROUP BY ALL
