SELECT 'prints' AS table_name, 'day,event_data,user_id' AS column_names, count(*) AS row_count
FROM prints
UNION ALL
SELECT 'taps', 'day,event_data,user_id', count(*) FROM taps
UNION ALL
SELECT 'pays', 'pay_date,total,user_id,value_prop', count(*) FROM pays
