-- uses: points
SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, reading,
    avg(reading) OVER baseline AS baseline_mean,
    (reading - baseline_mean) / nullif(stddev_samp(reading) OVER baseline, 0) AS z_score
FROM points
WHERE (family = 'coverage' AND interval_label = 'info_1m')
    OR (family = 'stopwatch' AND info = 'short_term_average')
WINDOW baseline AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
    ORDER BY event_ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 12 AND min(reading) OVER baseline < max(reading) OVER baseline
    AND abs(z_score) > 4
