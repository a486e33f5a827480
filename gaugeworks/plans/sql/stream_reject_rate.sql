-- uses: message_outcomes
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') AS minute_start, count(*) AS messages,
    sum(record_count)::BIGINT AS records,
    count(*) FILTER (outcome IN ('undecodable', 'invalid_json', 'bad_envelope', 'parse_error',
        'no_match'))
        AS failed,
    count(*) FILTER (outcome IN ('empty', 'unknown_class', 'no_records')) AS ignored,
    failed / messages AS failure_rate
FROM message_outcomes JOIN raw_messages USING (message_id)
GROUP BY 1
