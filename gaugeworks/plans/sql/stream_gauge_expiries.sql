-- uses: valid_records
WITH marked AS (
    SELECT *, arrived_at - INTERVAL 60 SECOND > lag(arrived_at) OVER (
        PARTITION BY family, host, component, farm, metric, interval_label, info, port
        ORDER BY arrived_at, record_id) AS begins_life
    FROM valid_records
), numbered AS (
    SELECT *, count(*) FILTER (begins_life) OVER (
        PARTITION BY family, host, component, farm, metric, interval_label, info, port
        ORDER BY arrived_at, record_id) AS life
    FROM marked
)
SELECT family, host, component, farm, metric, interval_label, info, port,
    min(arrived_at) AS alive_from,
    max(arrived_at) + INTERVAL 60 SECOND AS expired_at, count(*) AS updates,
    last(reading ORDER BY arrived_at, record_id) AS last_reading
FROM numbered
GROUP BY family, host, component, farm, metric, interval_label, info, port, life
HAVING expired_at < (SELECT max(arrived_at) FROM metric_records)
