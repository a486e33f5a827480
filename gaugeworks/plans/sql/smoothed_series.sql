-- uses: points
SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, reading,
    list_reduce(list(reading) OVER series, lambda before, next: 0.25 * next + 0.75 * before)
        AS smoothed
FROM points WHERE family = 'coverage' AND interval_label = 'info_5s'
WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
    ORDER BY event_ts)
