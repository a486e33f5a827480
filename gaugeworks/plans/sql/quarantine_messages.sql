-- uses: message_outcomes
SELECT message_id, topic, partition_id, msg_offset, arrived_at, outcome, o.message_class,
    CASE WHEN outcome IN ('undecodable', 'invalid_json', 'bad_envelope', 'parse_error') THEN 'ERROR'
        WHEN outcome = 'no_match' THEN 'WARNING' END AS severity,
    CASE WHEN outcome IN ('invalid_json', 'bad_envelope') THEN text
        WHEN outcome = 'parse_error' THEN substr(text, 1, 200)
        WHEN outcome = 'no_match' THEN substr(message, 1, 100) END AS evidence
FROM message_outcomes o
JOIN message_documents USING (message_id)
LEFT JOIN normalise_envelopes USING (message_id)
WHERE outcome <> 'ok'
