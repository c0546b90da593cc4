-- uses: logs
SELECT day, user_id, value_prop, clicked FROM shown
