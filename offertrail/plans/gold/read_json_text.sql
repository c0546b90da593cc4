-- uses: logs
SELECT 'last_week_prints' AS export_name,
       to_json({'day': day, 'event_data': {'value_prop': value_prop}, 'user_id': user_id})::VARCHAR
           AS line_text
FROM shown
WHERE day >= (FROM anchor)
UNION ALL
SELECT 'prints_clicked',
       to_json({
           'user_id': user_id, 'day_prints': day, 'value_prop': value_prop, 'clicked': clicked
       })::VARCHAR
FROM shown
WHERE day >= (FROM anchor) - 21
