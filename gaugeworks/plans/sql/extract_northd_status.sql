-- uses: backfill_metrics_table
SELECT message_id, ord, host, component, farm, sample_time, reading
FROM backfill_metrics_table WHERE family = 'northd_status'
