SELECT host, arrived_at AS silent_from,
    lead(arrived_at) OVER (PARTITION BY host ORDER BY arrived_at) AS silent_until,
    (epoch_us(coalesce(silent_until, max(arrived_at) OVER ())) - epoch_us(arrived_at)) / 1e6
        AS silent_seconds
FROM (SELECT DISTINCT host, arrived_at FROM metric_history)
QUALIFY silent_seconds > 450
