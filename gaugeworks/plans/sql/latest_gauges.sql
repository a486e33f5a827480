-- uses: valid_records
SELECT family, host, component, farm, metric, interval_label, info, port, record_id, sample_time,
    reading,
    arrived_at AS updated_at, count(*) OVER series AS updates,
    arrived_at < (SELECT max(arrived_at) - INTERVAL 60 SECOND FROM metric_records) AS expired
FROM valid_records
WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port)
QUALIFY row_number() OVER (series ORDER BY arrived_at DESC, record_id DESC) = 1
