-- uses: logs
WITH known AS (FROM shown WHERE user_id IS NOT NULL AND value_prop IS NOT NULL)
SELECT value_prop, position, count(*) AS views, sum(clicked)::BIGINT AS clicks,
       avg(clicked) AS click_rate, avg(clicked) / nullif(any_value(offer_rate), 0) AS lift
FROM known
JOIN (SELECT value_prop, avg(clicked) AS offer_rate FROM known GROUP BY ALL) USING (value_prop)
GROUP BY value_prop, position
