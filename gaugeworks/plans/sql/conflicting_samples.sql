WITH moments AS (
    SELECT family, host, component, farm, metric, interval_label, info, port, event_ts,
        count(DISTINCT sample_id) > 1 AS is_resent, count(DISTINCT reading) > 1 AS is_conflict
    FROM metric_history WHERE event_ts IS NOT NULL AND isfinite(reading)
    GROUP BY ALL
)
SELECT host, family, count(*) AS points, count(*) FILTER (is_resent) AS resent_points,
    count(*) FILTER (is_conflict) AS conflicting_points,
    max(event_ts) FILTER (is_conflict) AS last_conflict_at,
    conflicting_points / points AS conflict_share
FROM moments
GROUP BY host, family HAVING conflicting_points > 0
