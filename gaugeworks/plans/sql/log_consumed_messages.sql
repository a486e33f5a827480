-- uses: message_outcomes
WITH events (outcome, log_level, message) AS (
    VALUES ('ok', 'DEBUG', 'records sent'), ('no_match', 'WARNING', 'line not understood'),
        ('undecodable', 'ERROR', 'payload undecodable'),
        ('invalid_json', 'ERROR', 'payload is no JSON'),
        ('bad_envelope', 'ERROR', 'envelope unusable'),
        ('parse_error', 'ERROR', 'line broke its reader')
    UNION ALL
    SELECT DISTINCT outcome, 'DEBUG', 'message taken' FROM message_outcomes
    WHERE outcome <> 'undecodable'
)
SELECT topic, partition_id, msg_offset, log_level, message,
    CASE WHEN message = 'records sent' THEN record_count::BIGINT END AS message_count
FROM raw_messages JOIN message_outcomes USING (message_id) JOIN events USING (outcome)
