WITH documents AS (
    SELECT DISTINCT line_id, instance_name,
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which are no JSON.
    CASE WHEN json_valid(log_line)
        AND NOT regexp_matches(regexp_replace(log_line, '"(\\.|[^"\\])*"', '""', 'g'),
            '(?i)nan|inf|,\s*[]}]')
        THEN log_line END AS document
    FROM service_logs
), judged AS (
    SELECT *,
        try_cast(regexp_extract(document ->> '$.timestamp',
            '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(\+00:00)?Z$', 1) AS TIMESTAMP)
                AS moment,
        coalesce(moment IS NOT NULL AND json_type(document, '$.level') = 'VARCHAR'
            AND json_type(document, '$.component') = 'VARCHAR'
            AND json_type(document, '$.message') = 'VARCHAR', false) AS readable,
        CASE WHEN readable THEN document END AS line
    FROM documents
)
SELECT line_id, instance_name, readable, CASE WHEN readable
    THEN moment AT TIME ZONE 'UTC' END AS logged_at,
    line ->> '$.level' AS log_level, line ->> '$.component' AS component,
        line ->> '$.message' AS message,
    CASE WHEN json_type(line, '$.context.topic') = 'VARCHAR'
        THEN line ->> '$.context.topic' END AS topic,
    CASE WHEN json_type(line, '$.context.consumer_group') = 'VARCHAR'
        THEN line ->> '$.context.consumer_group' END AS consumer_group,
    CASE WHEN json_type(line, '$.context.error') = 'VARCHAR'
        THEN line ->> '$.context.error' END AS error_text,
    CASE WHEN json_type(line, '$.context.partition') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> '$.context.partition' AS BIGINT) END AS partition_id,
    CASE WHEN json_type(line, '$.context.offset') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> '$.context.offset' AS BIGINT) END AS msg_offset,
    CASE WHEN json_type(line, '$.context.message_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> '$.context.message_count' AS BIGINT) END AS message_count
FROM judged
