-- uses: valid_records
SELECT DISTINCT family, host, component, farm, metric, interval_label, info, port, sample_time,
    reading
FROM valid_records
