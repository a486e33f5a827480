-- uses: message_documents
WITH objects AS (
    SELECT message_id, arrived_at, unnest(['', 'host.', 'log.', 'log.file.']) AS prefix,
        unnest(json_extract(document, ['$', '$.host', '$.log', '$.log.file'])) AS object
    FROM message_documents
)
SELECT prefix || member.key AS key_path,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(DISTINCT message_id) AS messages,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM objects, json_each(object) AS member
WHERE json_type(object) = 'OBJECT'
GROUP BY 1, 2
