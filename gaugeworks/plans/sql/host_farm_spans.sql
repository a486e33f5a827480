WITH observed AS (
    SELECT host, event_ts, arg_max_null(farm, sample_id) AS farm
    FROM metric_history WHERE host IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY event_ts)
        - row_number() OVER (PARTITION BY host, farm ORDER BY event_ts) AS run
    FROM observed
)
SELECT host, farm, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY host ORDER BY min(event_ts)) AS valid_to,
        count(*) AS observations
FROM numbered GROUP BY host, farm, run
