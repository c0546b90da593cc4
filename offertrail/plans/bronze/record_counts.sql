-- uses: loads
SELECT log_name, source_file, count(*) AS records FROM archive GROUP BY ALL
UNION ALL
SELECT log_name, NULL, count(*) FROM archive GROUP BY log_name
