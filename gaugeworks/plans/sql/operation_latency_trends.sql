-- uses: points
WITH hours AS (
    SELECT farm, metric, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start,
        count(*) AS points,
        avg(reading) AS mean_p95, max(reading) AS max_p95,
        first(host ORDER BY reading DESC, host NULLS LAST) AS worst_host
    FROM points WHERE family = 'stopwatch' AND info = 'percentile_95th' GROUP BY ALL
)
SELECT h.*, h.mean_p95 / nullif(b.mean_p95, 0) AS change_ratio
FROM hours h
LEFT JOIN hours b ON h.farm IS NOT DISTINCT FROM b.farm AND h.metric IS NOT DISTINCT FROM b.metric
    AND h.hour_start = b.hour_start + INTERVAL 1 HOUR
