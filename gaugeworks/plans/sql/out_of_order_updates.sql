-- uses: valid_records
SELECT record_id, family, host, component, farm, metric, interval_label, info, port, event_ts,
    max(event_ts) OVER (PARTITION BY family, host, component, farm, metric, interval_label, info,
        port
        ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest_ts,
    (epoch(newest_ts) - epoch(event_ts))::BIGINT AS seconds_behind
FROM valid_records WHERE event_ts IS NOT NULL
QUALIFY event_ts < newest_ts
