SELECT day, user_id, event_data.value_prop AS value_prop FROM prints
