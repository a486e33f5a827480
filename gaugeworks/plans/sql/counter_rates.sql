-- uses: counter_steps
SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, elapsed_seconds,
    increase,
    increase / elapsed_seconds AS per_second, was_reset
FROM counter_steps
WHERE family IN ('ofctl_dump_ports', 'inc_engine')
    OR (family = 'coverage' AND interval_label = 'total')
    OR (family = 'stopwatch' AND info = 'total_samples')
