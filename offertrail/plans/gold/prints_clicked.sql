-- uses: logs
SELECT user_id, day AS day_prints, value_prop, clicked FROM shown WHERE day >= (FROM anchor) - 21
