-- uses: logs, wide
FROM with_payments
