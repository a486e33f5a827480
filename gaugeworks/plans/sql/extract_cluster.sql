-- uses: backfill_metrics_table
SELECT message_id, ord, host, component, farm, sample_time, metric, reading
FROM backfill_metrics_table WHERE family = 'cluster'
