-- uses: logs, wide
SELECT value_prop, views,
       (SELECT coalesce(sum(w.views), 0)::BIGINT FROM wide_views w
        WHERE w.value_prop = h.value_prop) AS wide_views,
       pay_count, pay_sum,
       (SELECT count(*) FROM paid p ANTI JOIN shown USING (user_id, day)
        WHERE p.value_prop = h.value_prop AND p.user_id IS NOT NULL
          AND (FROM anchor) - p.day BETWEEN 1 AND 21) AS unprinted_pays,
       (SELECT coalesce(sum(w.pay_count), 0)::BIGINT FROM wide_payments w
        WHERE w.value_prop = h.value_prop) AS wide_pay_count,
       (SELECT coalesce(sum(w.pay_sum), 0) FROM wide_payments w
        WHERE w.value_prop = h.value_prop) AS wide_pay_sum
FROM (
    SELECT value_prop, sum(views)::BIGINT AS views, sum(pay_count)::BIGINT AS pay_count,
           sum(pay_sum) AS pay_sum
    FROM history
    GROUP BY value_prop
) h
