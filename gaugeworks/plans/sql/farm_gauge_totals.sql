-- uses: points
WITH latest AS (
    SELECT family, host, component, farm, metric, interval_label, info, port,
        time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
            arg_max(reading, event_ts) AS reading
    FROM points WHERE family IN ('dpctl_ct_stats', 'memory', 'other_count') GROUP BY ALL
)
SELECT farm, family, metric, window_start, count(*) AS series_count, sum(reading) AS total_reading,
    max(reading) AS max_reading
FROM latest GROUP BY ALL
