-- uses: logs
SELECT log_name, day_text, count(*) AS records, day FROM logged GROUP BY ALL
