-- uses: latest_gauges
SELECT family, host, component, farm, metric, interval_label, info, port, reading, updated_at,
    updates
FROM latest_gauges
