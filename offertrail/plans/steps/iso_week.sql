-- uses: logs
SELECT day, user_id, value_prop, isoyear(day)::INTEGER AS iso_year, week(day)::INTEGER AS iso_week
FROM shown
