-- uses: logs
SELECT day, to_json({'value_prop': value_prop})::VARCHAR AS event_data, user_id FROM shown
