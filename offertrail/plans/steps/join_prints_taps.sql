-- uses: logs, wide
FROM with_taps
