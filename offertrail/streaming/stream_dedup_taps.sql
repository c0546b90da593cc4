-- uses: logs
SELECT DISTINCT * FROM tapped WHERE user_id IS NOT NULL AND value_prop IS NOT NULL
