-- uses: backfill_metrics_table
SELECT message_id, ord, host, component, farm, sample_time, metric, interval_label, reading
FROM backfill_metrics_table WHERE family = 'coverage'
