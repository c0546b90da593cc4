-- uses: logs
SELECT user_id, value_prop, sum(clicks)::BIGINT AS clicks FROM daily WHERE views > 0 GROUP BY ALL
