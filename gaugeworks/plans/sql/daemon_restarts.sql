-- uses: points
WITH compared AS (
    SELECT *, reading < lag(reading) OVER series AS fell, lag(event_ts) OVER series AS previous_ts
    FROM points WHERE family = 'coverage' AND interval_label = 'total'
    WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
        ORDER BY event_ts)
)
SELECT host, component, event_ts, count(previous_ts) AS compared, count(*) FILTER (fell) AS fallen,
    max(previous_ts) FILTER (fell) AS last_seen_before
FROM compared GROUP BY host, component, event_ts HAVING fallen > 0
