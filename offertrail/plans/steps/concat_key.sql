-- uses: logs
SELECT log_name, user_id, day_text || value_prop AS day_value_prop
FROM logged
WHERE log_name <> 'pays' AND day IS NOT NULL
