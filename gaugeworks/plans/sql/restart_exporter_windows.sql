-- uses: valid_records
WITH timed AS (
    SELECT record_id, arrived_at,
        time_bucket(INTERVAL 1 HOUR, max(arrived_at) OVER (), 'UTC') AS last_hour,
        (epoch_us(arrived_at) - epoch_us(last_hour)) / 1e6 AS second,
        CASE WHEN second >= 30 THEN 3 WHEN second >= 0 THEN 2
            WHEN second >= -3600 AND second < -60 THEN 1 END AS taken_by
    FROM metric_records
), runs AS (
    SELECT taken_by AS run_no, count(*) AS taken, max(arrived_at) AS clock,
        strftime((last_hour AT TIME ZONE 'UTC') - to_hours((taken_by = 1)::INTEGER), '%Y%m%d%H')
            AS window_name
    FROM timed WHERE taken_by IS NOT NULL GROUP BY ALL
), live AS (
    SELECT runs.*, valid_records.*
    FROM valid_records JOIN timed USING (record_id, arrived_at)
    JOIN runs ON taken_by = run_no OR (taken_by = 2 AND run_no = 3)
    WHERE arrived_at >= clock - INTERVAL 60 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY run_no, family, host, component, farm, metric, interval_label, info, port
        ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT run_no, window_name, taken, family,
    family || '{' || concat_ws(',',
        'component="' || replace(regexp_replace(component, '([\\"])', '\\\1', 'g'), chr(10),
            '\n') || '"',
        'host="' || replace(regexp_replace(host, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'farm="' || replace(regexp_replace(farm, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'interval="' || replace(regexp_replace(interval_label, '([\\"])', '\\\1', 'g'), chr(10),
            '\n') || '"',
        'info="' || replace(regexp_replace(info, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'port="' || replace(regexp_replace(port, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"',
        'metric="' || replace(regexp_replace(metric, '([\\"])', '\\\1', 'g'), chr(10), '\n') || '"'
    ) || '}' AS series_text,
    reading
FROM live
