-- uses: line_values, resolve_farms
SELECT message_id, ord, arrived_at, lower(message_class) AS family, e.host, component, farm, metric,
    interval_label, info, port, sample_time,
    CASE WHEN regexp_full_match(sample_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(sample_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS event_ts,
    reading
FROM line_values
JOIN normalise_envelopes e USING (message_id)
JOIN resolve_farms USING (message_id)
JOIN raw_messages USING (message_id)
