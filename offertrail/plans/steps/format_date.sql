-- uses: logs
SELECT day, day::VARCHAR AS day_text, user_id, value_prop, total FROM paid
