-- uses: points
SELECT family, host, component, farm, metric, interval_label, info, port,
    time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start, count(*) AS points,
    min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
    arg_max(reading, event_ts) AS last_reading
FROM points GROUP BY ALL
