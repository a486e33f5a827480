-- uses: points
SELECT family, host, component, farm, metric, interval_label, info, port, event_ts,
    (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER series)) / 1e6 AS elapsed_seconds,
    reading < lag(reading) OVER series AS was_reset,
    CASE WHEN was_reset THEN reading ELSE reading - lag(reading) OVER series END AS increase
FROM points WHERE reading >= 0
WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
    ORDER BY event_ts)
QUALIFY elapsed_seconds IS NOT NULL
