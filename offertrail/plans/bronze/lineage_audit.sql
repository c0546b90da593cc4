-- uses: loads
SELECT log_name, source_file, load_timestamp, row_number() OVER versions AS load_no, is_current,
       count(*) AS records, count(*) - lag(count(*)) OVER versions AS records_change,
       count(*) - count(day) AS bad_dates, min(day) AS first_day, max(day) AS last_day
FROM archive
GROUP BY log_name, source_file, load_timestamp, is_current
WINDOW versions AS (PARTITION BY log_name, source_file ORDER BY load_timestamp)
