-- uses: logs
SELECT day::VARCHAR AS day, value_prop, user_id FROM shown WHERE shown.day >= (FROM anchor)
