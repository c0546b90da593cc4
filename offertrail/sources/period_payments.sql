-- The payments of the last four weeks that have a user and an offer, with their period.
period_payments AS (
    SELECT user_id, if(day >= (FROM anchor), 'last', 'last-3') AS week_prints, value_prop, total
    FROM paid
    WHERE day - (FROM anchor) BETWEEN -21 AND 6 AND user_id IS NOT NULL AND value_prop IS NOT NULL
)
