SELECT * FROM metric_history
WHERE event_ts IS NOT NULL AND isfinite(reading)
QUALIFY row_number() OVER (PARTITION BY family, host, component, farm, metric, interval_label, info,
    port, event_ts
    ORDER BY sample_id DESC) = 1
