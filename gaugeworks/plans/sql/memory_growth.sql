-- uses: points
WITH timed AS (
    SELECT *, (epoch_us(event_ts) - min(epoch_us(event_ts)) OVER ()) / 3600e6 AS hours
    FROM points WHERE family = 'memory'
        AND abs(epoch_us(event_ts) - epoch_us(arrived_at)) <= 86400e6
)
SELECT family, host, component, farm, metric, interval_label, info, port, count(*) AS points,
    arg_max(reading, event_ts) AS last_reading,
    CASE WHEN abs(regr_slope(reading, hours)) < 1e-6 THEN 0 ELSE regr_slope(reading, hours) END
        AS growth_per_hour
FROM timed GROUP BY ALL HAVING count(*) >= 3
