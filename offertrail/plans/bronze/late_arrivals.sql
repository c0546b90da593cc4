-- uses: loads
WITH first_loads AS (
    FROM archive
    QUALIFY load_timestamp = min(load_timestamp) OVER (PARTITION BY log_name, source_file)
),
lags AS (
    SELECT log_name, (load_timestamp::DATE - day)::INTEGER AS lag_days,
           cume_dist() OVER (PARTITION BY log_name ORDER BY lag_days) AS share_arrived
    FROM first_loads
    WHERE day IS NOT NULL
)
SELECT log_name, lag_days, count(*) AS records, share_arrived FROM lags GROUP BY ALL
