-- uses: logs, wide
FROM wide
