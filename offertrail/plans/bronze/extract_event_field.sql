-- uses: loads
SELECT source_file, load_timestamp, day_text AS day, user_id, value_prop, status
FROM archive
WHERE log_name = 'prints'
