-- uses: record_documents
WITH numbers AS (
    SELECT *, unnest(CASE WHEN json_exists(document, '$.value') THEN ['value']
        ELSE ['info_5s', 'info_1m', 'info_1h', 'total'] END) AS key
    FROM record_documents
    WHERE json_type(document, '$.command') = 'VARCHAR' AND NOT json_exists(document, '$.name')
)
SELECT record_id, document ->> '$.command' AS family,
    CASE WHEN json_type(document, '$.host') = 'VARCHAR' THEN document ->> '$.host' END AS host,
    CASE WHEN json_type(document, '$.component') = 'VARCHAR'
        THEN document ->> '$.component' END AS component,
    CASE WHEN json_type(document, '$.farm') = 'VARCHAR' THEN document ->> '$.farm' END AS farm,
    CASE WHEN json_type(document, '$.metric') = 'VARCHAR'
        THEN document ->> '$.metric' END AS metric,
    CASE WHEN key <> 'value' THEN key
        WHEN json_type(document, '$.interval') = 'VARCHAR'
            THEN document ->> '$.interval' END AS interval_label,
    CASE WHEN json_type(document, '$.info') = 'VARCHAR' THEN document ->> '$.info' END AS info,
    CASE WHEN json_type(document, '$.port') = 'VARCHAR' THEN document ->> '$.port' END AS port,
    CASE WHEN json_type(document, '$.time') = 'VARCHAR'
        THEN document ->> '$.time' END AS sample_time,
    (document ->> ('$.' || key))::DOUBLE AS reading
FROM numbers
WHERE json_type(document, '$.' || key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
