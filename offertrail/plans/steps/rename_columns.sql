SELECT pay_date AS day_prints, total, user_id, value_prop AS value_prop_pays FROM pays
