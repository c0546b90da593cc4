-- uses: logs, features
WITH scored AS (
    UNPIVOT (
        FROM featured
        WHERE day >= (FROM anchor) AND user_id IS NOT NULL AND value_prop IS NOT NULL
    ) ON views_3w, clicks_3w, pays_3w, amount_3w INTO NAME feature VALUE score
),
-- The rank-sum form: tied prints share the mean of their ranks.
ranked AS (
    SELECT feature, clicked,
           rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT feature, count(*) FILTER (clicked = 1) AS positives,
       count(*) FILTER (clicked = 0) AS negatives,
       (sum(mean_rank * clicked) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (VALUES ('views_3w'), ('clicks_3w'), ('pays_3w'), ('amount_3w')) AS every_one (feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
