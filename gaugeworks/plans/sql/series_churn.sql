WITH active AS (
    SELECT DISTINCT family, host, component, farm, metric, interval_label, info, port,
        time_bucket(INTERVAL 1 HOUR, arrived_at, 'UTC') AS hour_start
    FROM metric_history
), marked AS (
    SELECT *, lag(hour_start) OVER series IS NULL AS is_new,
        lead(hour_start) OVER series IS NULL AND hour_start < max(hour_start) OVER () AS has_ended
    FROM active
    WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
        ORDER BY hour_start)
)
SELECT family, farm, hour_start, count(*) AS active_series, count(*) FILTER (is_new) AS new_series,
    count(*) FILTER (has_ended) AS ended_series
FROM marked GROUP BY ALL
