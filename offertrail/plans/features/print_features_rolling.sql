-- uses: logs, features
FROM featured WHERE day >= (SELECT max(day) - 6 FROM shown)
