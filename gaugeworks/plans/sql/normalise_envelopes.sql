-- uses: message_documents
WITH chosen AS (
    SELECT message_id, json_extract(document, '$.message') AS message,
        CASE WHEN coalesce(json_extract(document, '$.hostname'), '"Unknown"') <> '"Unknown"'
            THEN json_extract(document, '$.hostname')
            WHEN coalesce(json_type(document, '$.host'), 'OBJECT') = 'OBJECT'
            THEN coalesce(json_extract(document, '$.host.name'), '"Unknown"') END AS host,
        CASE WHEN coalesce(json_extract(document, '$.log_path'), '"Unknown"') <> '"Unknown"'
            THEN json_extract(document, '$.log_path')
            WHEN coalesce(json_type(document, '$.log'), 'OBJECT') = 'OBJECT'
                AND coalesce(json_type(document, '$.log.file'), 'OBJECT') = 'OBJECT'
            THEN coalesce(json_extract(document, '$.log.file.path'), '"Unknown"') END AS path
    FROM message_documents
    WHERE json_type(document) = 'OBJECT'
), accepted AS (
    SELECT message_id, host ->> '$' AS host, string_split(path ->> '$', '/')[-1] AS file_name,
        message ->> '$' AS message
    FROM chosen
    WHERE json_type(message) = 'VARCHAR' AND json_type(path) = 'VARCHAR'
        AND json_type(host) IN ('VARCHAR', 'NULL')
)
SELECT message_id, host,
    regexp_extract_all(file_name, '(?s)^(.*)-', 1)[1] AS component,
    regexp_extract_all(message, '^\[([^\]\n]*)\]', 1)[1] AS message_class,
    message
FROM accepted
