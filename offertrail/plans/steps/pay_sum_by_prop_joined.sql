-- uses: logs, wide
SELECT user_id, value_prop, pay_sum FROM wide_payments
