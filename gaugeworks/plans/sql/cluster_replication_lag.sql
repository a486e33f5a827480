-- uses: points
WITH positions AS (
    SELECT farm, component, host, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
        last(reading ORDER BY event_ts, sample_id) AS log_index
    FROM points WHERE family = 'cluster' AND metric = 'highest_log_index' GROUP BY ALL
)
SELECT *, count(*) OVER moment AS members, max(log_index) OVER moment - log_index AS entries_behind
FROM positions WINDOW moment AS (PARTITION BY farm, component, window_start)
