-- uses: logs
FROM shown
