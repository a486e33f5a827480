-- uses: line_values
WITH counted AS (SELECT message_id, count(*)::INTEGER AS records FROM line_values GROUP BY ALL)
SELECT message_id, message_class,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'undecodable'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN message IS NULL THEN 'bad_envelope'
        WHEN f.message_id IS NULL THEN 'unknown_class'
        WHEN records > 0 THEN 'ok'
        WHEN sample_time IS NULL
            AND message_class NOT IN ('STOPWATCH', 'MEMORY', 'INC_ENGINE', 'OFCTL_DUMP_PORTS')
        THEN 'no_match'
        WHEN sample_time IS NOT NULL AND len(gauges) = 0 THEN 'no_records'
        ELSE 'parse_error' END AS outcome,
    coalesce(records, 0) AS record_count
FROM message_documents
LEFT JOIN normalise_envelopes USING (message_id)
LEFT JOIN line_fields f USING (message_id)
LEFT JOIN counted USING (message_id)
