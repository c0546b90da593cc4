-- uses: logs, wide
SELECT user_id, day_prints, value_prop_prints AS value_prop, clicked FROM wide
