-- uses: line_fields
SELECT message_id, ord::INTEGER AS ord, sample_time, gauge[1] AS metric, gauge[2] AS interval_label,
    gauge[3] AS info, gauge[4] AS port,
    coalesce(try_cast(regexp_extract(gauge[5],
        '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1)
            AS DOUBLE),
        CASE WHEN port IS NOT NULL THEN -1 END) AS reading
FROM (
    SELECT message_id, sample_time, unnest(gauges) AS gauge, generate_subscripts(gauges, 1) AS ord
    FROM line_fields WHERE sample_time IS NOT NULL
)
QUALIFY bool_and(reading IS NOT NULL) OVER (PARTITION BY message_id)
