-- uses: logs, wide
SELECT user_id, value_prop, views FROM wide_views
