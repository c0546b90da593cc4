-- uses: logs
SELECT user_id, if(days_in >= 0, 'last', 'last-3') AS week_prints, value_prop,
       sum(views)::BIGINT AS views
FROM daily
WHERE days_in >= -21 AND daily.views > 0
GROUP BY ALL
