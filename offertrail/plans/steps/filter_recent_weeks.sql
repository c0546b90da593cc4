-- uses: logs
SELECT day, user_id, value_prop FROM shown WHERE day >= (FROM anchor) - 21
