SELECT farm, metric, window_start, count(*) AS samples, avg(reading) AS mean_rate,
    max(reading) AS max_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM (SELECT DISTINCT * FROM metric_history)
    WHERE family = 'coverage' AND interval_label = 'info_1m' AND isfinite(reading)
        AND epoch_us(arrived_at) - epoch_us(event_ts) BETWEEN -60e6 AND 600e6
)
GROUP BY ALL
