-- uses: valid_records
WITH updates AS (
    SELECT family, host, component, farm, metric, interval_label, info, port, reading, arrived_at,
        false AS is_record, sample_id AS id
    FROM metric_history WHERE isfinite(reading)
    UNION ALL
    SELECT family, host, component, farm, metric, interval_label, info, port, reading, arrived_at,
        true, record_id
    FROM valid_records
)
SELECT family, host, component, farm, metric, interval_label, info, port, reading,
    arrived_at AS updated_at,
    CASE WHEN NOT is_record THEN 'kept' WHEN bool_and(is_record) OVER series THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM updates
WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port)
QUALIFY row_number() OVER (series ORDER BY arrived_at DESC, is_record DESC, id DESC) = 1
