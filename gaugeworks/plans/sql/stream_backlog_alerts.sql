-- uses: points
WITH numbered AS (
    SELECT *, count(*) FILTER (reading <= 0) OVER series AS spell, lead(event_ts)
        OVER series AS next_ts
    FROM points
    WHERE family = 'cluster' AND metric IN ('entries_not_yet_committed', 'entries_not_yet_applied')
    WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
        ORDER BY event_ts)
)
SELECT family, host, component, farm, metric, interval_label, info, port,
    min(event_ts) AS started_at,
    list(event_ts ORDER BY event_ts)[3] AS fired_at, arg_max_null(next_ts, event_ts) AS resolved_at,
    count(*) AS points, max(reading) AS peak_reading
FROM numbered WHERE reading > 0
GROUP BY family, host, component, farm, metric, interval_label, info, port, spell
    HAVING count(*) >= 3
