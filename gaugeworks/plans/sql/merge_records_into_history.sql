-- uses: points, valid_records
WITH samples AS (
    SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, reading,
        arrived_at,
        false AS is_record, sample_id AS id
    FROM points
    UNION ALL
    SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, reading,
        arrived_at,
        true, record_id
    FROM valid_records WHERE event_ts IS NOT NULL
)
SELECT family, host, component, farm, metric, interval_label, info, port, event_ts, reading,
    CASE WHEN NOT is_record THEN 'kept' WHEN bool_and(is_record) OVER point THEN 'inserted'
        ELSE 'replaced' END AS merge_action
FROM samples
WINDOW point AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port,
    event_ts)
QUALIFY row_number() OVER (point ORDER BY is_record DESC, arrived_at DESC, id DESC) = 1
