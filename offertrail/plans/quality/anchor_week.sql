-- uses: logs
WITH modes AS (
    SELECT unnest(['calendar', 'rolling']) AS anchor_mode, latest_day,
           isoyear(latest_day)::INTEGER AS iso_year, week(latest_day)::INTEGER AS iso_week,
           unnest([(FROM anchor), latest_day - 6]) AS target_start
    FROM (SELECT max(day) AS latest_day FROM shown)
    WHERE latest_day IS NOT NULL
)
SELECT *, target_start - 21 AS history_start,
       (SELECT count(*) FROM shown WHERE day >= target_start) AS target_prints,
       (SELECT count(*) FROM shown WHERE target_start - day BETWEEN 1 AND 21) AS history_prints
FROM modes
