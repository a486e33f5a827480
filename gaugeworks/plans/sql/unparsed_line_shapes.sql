-- uses: message_outcomes
SELECT outcome,
    substr(regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), 1,
        100) AS shape,
    count(*) AS messages, count(DISTINCT host) AS hosts, min(message_id) AS example_message_id
FROM message_outcomes JOIN normalise_envelopes USING (message_id)
WHERE outcome IN ('unknown_class', 'no_match', 'parse_error', 'no_records')
GROUP BY ALL
