WITH counted AS (
    SELECT family, label_name, value, count(*) AS series
    FROM (SELECT DISTINCT family, host, component, farm, metric, interval_label, info, port
        FROM metric_history)
    UNPIVOT (value FOR label_name IN (host, component, farm, metric, interval_label, info, port))
    GROUP BY ALL
)
SELECT family, label_name, sum(series)::BIGINT AS series_count, count(*) AS distinct_values,
    first(value ORDER BY series DESC, value) AS top_value, max(series) AS top_series
FROM counted GROUP BY ALL
