WITH delays AS (
    SELECT host, (epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 AS delay
    FROM (SELECT DISTINCT * FROM metric_history WHERE event_ts IS NOT NULL)
)
SELECT host, count(*) AS samples,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay, count(*) FILTER (delay > 60) AS late_samples,
    count(*) FILTER (delay < 0) AS future_samples
FROM delays GROUP BY host
