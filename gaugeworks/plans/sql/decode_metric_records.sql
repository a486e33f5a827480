-- uses: record_documents
WITH judged AS (
    SELECT record_id,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN json_exists(document, '$.command') AND NOT json_exists(document, '$.name')
                THEN 'legacy'
            WHEN json_type(document, '$.name') = 'VARCHAR'
                AND regexp_full_match(document ->> '$.name', '[A-Za-z_][A-Za-z0-9_]*')
                AND (document ->> '$.type') = 'gauge'
                AND json_type(document, '$.values.doubleValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(document, '$.labels') = 'OBJECT'
                AND list_has_all(['VARCHAR', 'NULL'], json_type(document, [
                    '$.labels.host', '$.labels.component', '$.labels.farm', '$.labels.metric',
                    '$.labels.interval', '$.labels.info', '$.labels.port']))
            THEN 'valid' ELSE 'bad_shape' END AS status,
        CASE WHEN status = 'valid' THEN document END AS record
    FROM record_documents
)
SELECT record_id, status, record ->> '$.name' AS family,
    record ->> '$.labels.host' AS host,
    record ->> '$.labels.component' AS component,
    record ->> '$.labels.farm' AS farm,
    record ->> '$.labels.metric' AS metric,
    record ->> '$.labels.interval' AS interval_label,
    record ->> '$.labels.info' AS info,
    record ->> '$.labels.port' AS port,
    CASE WHEN json_type(record, '$.time') = 'VARCHAR' THEN record ->> '$.time' END AS sample_time,
    CASE WHEN regexp_full_match(sample_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(sample_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS event_ts,
    (record ->> '$.values.doubleValue')::DOUBLE AS reading
FROM judged
