-- uses: parse_service_logs
SELECT instance_name, time_bucket(INTERVAL 1 HOUR, logged_at, 'UTC') AS hour_start,
    count(*) FILTER (message = 'message taken') AS taken,
    coalesce(sum(message_count) FILTER (message = 'records sent'), 0)::BIGINT AS records_sent,
    coalesce(sum(message_count) FILTER (message = 'records dropped'), 0)::BIGINT AS records_dropped,
    count(*) FILTER (log_level = 'WARNING') AS warnings,
    count(*) FILTER (log_level IN ('ERROR', 'CRITICAL')) AS errors,
    errors / nullif(taken, 0) AS error_rate
FROM parse_service_logs WHERE readable
GROUP BY 1, 2
