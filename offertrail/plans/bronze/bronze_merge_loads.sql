SELECT pay_date, total, user_id, value_prop, source_file, load_timestamp,
       count(DISTINCT load_timestamp) OVER (PARTITION BY source_file) AS load_count
FROM pay_loads
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY source_file)
