-- uses: logs
SELECT day, user_id, value_prop FROM shown WHERE (FROM anchor) - day BETWEEN 1 AND 21
