-- uses: logs
WITH distinct_rows (log_name, n) AS (
    VALUES ('prints', (SELECT count(*) FROM (SELECT DISTINCT *, event_data IS NULL FROM prints))),
           ('taps', (SELECT count(*) FROM (SELECT DISTINCT *, event_data IS NULL FROM taps))),
           ('pays', (SELECT count(*) FROM (SELECT DISTINCT * FROM pays)))
)
SELECT d.log_name, count(l.log_name) AS records, records - count(day) AS bad_dates,
       min(day) AS first_day, max(day) AS last_day, records - count(user_id) AS null_users,
       records - count(value_prop) AS null_props,
       count(*) FILTER (l.log_name = 'pays' AND total IS NULL) AS null_totals,
       count(*) FILTER (total < 0) AS negative_totals, count(DISTINCT user_id) AS users,
       count(DISTINCT value_prop) AS props, records - d.n AS surplus_rows
FROM distinct_rows d
LEFT JOIN logged l ON l.log_name = d.log_name
GROUP BY d.log_name, d.n
