-- uses: points
SELECT family, host, component, farm, metric, interval_label, info, port, grid_ts,
    max(event_ts) AS source_ts, arg_max(reading, event_ts) AS reading
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') + to_minutes(unnest([0, 5, 10]))
        AS grid_ts
    FROM points
)
WHERE event_ts <= grid_ts AND event_ts > grid_ts - INTERVAL 10 MINUTE
GROUP BY ALL
