-- uses: counter_steps
WITH pairs AS (
    SELECT farm, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start, host, metric,
        sum(increase) AS event_count
    FROM counter_steps WHERE family = 'coverage' AND interval_label = 'total' GROUP BY ALL
)
SELECT farm, hour_start,
    (row_number() OVER (farm_hour ORDER BY event_count DESC, host NULLS LAST,
        metric NULLS LAST))::INTEGER
        AS place,
    host, metric, event_count, event_count / nullif(sum(event_count) OVER farm_hour, 0) AS share
FROM pairs
WINDOW farm_hour AS (PARTITION BY farm, hour_start)
QUALIFY place <= 10
