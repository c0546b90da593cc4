-- uses: loads
SELECT log_name, day, isoyear(day)::INTEGER AS iso_year, week(day)::INTEGER AS iso_week, user_id,
       value_prop, day_text || value_prop AS day_value_prop, total, source_file
FROM archive
WHERE is_current AND day IS NOT NULL AND status <> 'unparseable'
