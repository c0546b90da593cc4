-- uses: landing
-- load_timestamp is left out, since it is the time of the run.
SELECT delivery, file_name AS source_file, day_text AS day, position, value_prop, user_id
FROM landed
WHERE fault IS NULL AND log_name <> 'pays'
