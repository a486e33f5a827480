SELECT *,
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which are no JSON.
    CASE WHEN json_valid(text)
        AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'),
            '(?i)nan|inf|,\s*[]}]')
        THEN text END AS document
FROM (SELECT *, try(decode(payload)) AS text FROM raw_messages)
