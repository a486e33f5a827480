WITH positions AS (
    SELECT 'raw_messages' AS source_table, topic, partition_id, msg_offset,
        octet_length(payload) AS bytes
    FROM raw_messages
    UNION ALL
    SELECT 'metric_records', topic, partition_id, msg_offset, strlen(payload) FROM metric_records
), gaps AS (
    SELECT *, greatest(0, msg_offset - 1
        - lag(msg_offset) OVER (PARTITION BY source_table, topic, partition_id ORDER BY msg_offset))
            AS gap
    FROM positions
)
SELECT source_table, topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, sum(gap)::BIGINT AS missing_offsets,
        count(*) FILTER (gap > 0) AS holes,
    coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY source_table, topic) AS load_ratio
FROM gaps
GROUP BY source_table, topic, partition_id
