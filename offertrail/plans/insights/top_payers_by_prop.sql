-- uses: logs
SELECT value_prop,
       row_number() OVER (PARTITION BY value_prop ORDER BY pay_sum DESC, user_id)::INTEGER
           AS payer_rank,
       user_id, pay_count, pay_sum
FROM history
WHERE pay_count > 0
QUALIFY payer_rank <= 10
