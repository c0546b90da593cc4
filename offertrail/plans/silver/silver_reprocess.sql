-- uses: loads
WITH known AS (
    FROM archive
    WHERE load_timestamp <= TIMESTAMP '2020-12-03 12:00:00'
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY log_name, source_file)
),
usable AS (FROM known WHERE day IS NOT NULL AND status <> 'unparseable'),
anchor AS (SELECT date_trunc('week', max(day))::DATE FROM usable WHERE log_name = 'prints')
SELECT s.day AS day_prints, s.user_id, if(s.day >= (FROM anchor), 'last', 'last-3') AS week_prints,
       s.value_prop AS value_prop_prints, t.value_prop AS value_prop_taps,
       p.value_prop AS value_prop_pays,
       coalesce(s.value_prop = t.value_prop, false)::INTEGER AS clicked, p.total
FROM usable s
LEFT JOIN usable t
  ON t.log_name = 'taps' AND t.user_id IS NOT DISTINCT FROM s.user_id AND t.day = s.day
LEFT JOIN usable p
  ON p.log_name = 'pays' AND p.user_id IS NOT DISTINCT FROM s.user_id AND p.day = s.day
WHERE s.log_name = 'prints' AND s.day >= (FROM anchor) - 21
