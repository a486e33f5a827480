SELECT record_id, arrived_at,
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which are no JSON.
    CASE WHEN json_valid(payload)
        AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'),
            '(?i)nan|inf|,\s*[]}]')
        THEN payload END AS document
FROM metric_records
