-- uses: logs, wide
SELECT *, coalesce(value_prop_prints = value_prop_taps, false)::INTEGER AS clicked FROM with_taps
