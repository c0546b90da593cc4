-- uses: logs, wide
SELECT user_id, value_prop, pay_count FROM wide_payments
