-- uses: logs, features
SELECT * EXCLUDE (position) FROM featured WHERE day >= (FROM anchor)
