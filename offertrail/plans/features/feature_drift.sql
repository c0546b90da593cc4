-- uses: logs, features
WITH counts AS (
    UNPIVOT (
        SELECT *, day >= (FROM anchor) AS is_current
        FROM featured
        WHERE day >= (FROM anchor) - 7 AND user_id IS NOT NULL AND value_prop IS NOT NULL
    ) ON views_3w, clicks_3w, pays_3w INTO NAME feature VALUE n
),
bucketed AS (
    SELECT *, list_max([edge FOR edge IN [0, 1, 2, 4, 8, 16] IF edge <= n]) AS bucket FROM counts
),
buckets AS (
    SELECT feature, bucket, count(*) FILTER (is_current) AS current_prints,
           count(*) FILTER (NOT is_current) AS previous_prints
    FROM (
        SELECT *, unnest([0, 1, 2, 4, 8, 16]) AS bucket
        FROM (VALUES ('views_3w'), ('clicks_3w'), ('pays_3w')) AS every_one (feature)
    )
    LEFT JOIN bucketed USING (feature, bucket)
    GROUP BY ALL
),
shares AS (
    SELECT *, (current_prints + 1) / (sum(current_prints) OVER (PARTITION BY feature) + 6) AS p,
           (previous_prints + 1) / (sum(previous_prints) OVER (PARTITION BY feature) + 6) AS q
    FROM buckets
)
SELECT * EXCLUDE (p, q), sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS psi FROM shares
