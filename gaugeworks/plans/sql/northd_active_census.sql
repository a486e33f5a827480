-- uses: points
WITH daemons AS (
    SELECT farm, host, component, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
        last(reading ORDER BY event_ts, sample_id) AS state
    FROM points WHERE family = 'northd_status' GROUP BY ALL
)
SELECT farm, window_start, count(*) FILTER (state = 1) AS active_daemons,
    count(*) FILTER (state = 0.5) AS standby_daemons,
        count(*) FILTER (state = -1) AS paused_daemons,
    count(*) FILTER (state NOT IN (1, 0.5, -1)) AS other_daemons,
    CASE active_daemons WHEN 0 THEN 'none_active' WHEN 1 THEN 'healthy'
        ELSE 'several_active' END AS verdict
FROM daemons GROUP BY farm, window_start
