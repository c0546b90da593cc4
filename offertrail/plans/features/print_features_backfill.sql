-- uses: logs, features
SELECT date_trunc('week', day)::DATE AS week_start, * EXCLUDE (position) FROM featured
