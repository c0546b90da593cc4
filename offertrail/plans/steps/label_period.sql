-- uses: logs
SELECT day, user_id, value_prop, if(day >= (FROM anchor), 'last', 'last-3') AS week_prints
FROM shown
WHERE day >= (FROM anchor) - 21
