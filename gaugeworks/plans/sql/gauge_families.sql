-- uses: latest_gauges
SELECT family,
    concat_ws(',',
        CASE WHEN component IS NOT NULL THEN 'component' END,
        CASE WHEN host IS NOT NULL THEN 'host' END,
        CASE WHEN farm IS NOT NULL THEN 'farm' END,
        CASE WHEN interval_label IS NOT NULL THEN 'interval' END,
        CASE WHEN info IS NOT NULL THEN 'info' END,
        CASE WHEN port IS NOT NULL THEN 'port' END,
        CASE WHEN metric IS NOT NULL THEN 'metric' END
    ) AS label_names,
    count(*) AS series_count, sum(updates)::BIGINT AS records,
    row_number() OVER (PARTITION BY family ORDER BY series_count DESC, label_names) = 1 AS is_usual
FROM latest_gauges
GROUP BY family, label_names
