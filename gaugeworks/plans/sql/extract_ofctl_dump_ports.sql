-- uses: backfill_metrics_table
SELECT message_id, ord, host, component, farm, sample_time, metric, port, reading
FROM backfill_metrics_table WHERE family = 'ofctl_dump_ports'
