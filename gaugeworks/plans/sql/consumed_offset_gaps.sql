-- uses: parse_service_logs
SELECT line_id, instance_name, topic, partition_id, logged_at,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY logged_at, line_id)
        AS previous_offset,
    msg_offset, CASE WHEN msg_offset > previous_offset + 1 THEN 'skipped' ELSE 'reread' END AS kind,
    abs(msg_offset - previous_offset - 1) AS messages
FROM parse_service_logs
WHERE message = 'message taken' AND topic IS NOT NULL AND partition_id IS NOT NULL
    AND msg_offset IS NOT NULL
QUALIFY msg_offset <> previous_offset + 1
