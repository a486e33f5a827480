-- uses: points
WITH reports AS (
    SELECT host, component, farm, interval_label, info, port, event_ts,
        max(reading) FILTER (metric = 'cache_expr') AS x,
        max(reading) FILTER (metric = 'cache_matches') AS y,
        max(reading) FILTER (metric = 'mem_usage') AS kb
    FROM points WHERE family = 'lflow_cache' GROUP BY ALL
), sums AS (
    SELECT farm, count(*) AS reports, sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy,
        sum(x * kb) AS xk, sum(y * kb) AS yk
    FROM reports WHERE x + y + kb IS NOT NULL GROUP BY farm
)
SELECT farm, reports,
    CASE WHEN xy * xy < 0.9999 * xx * yy
        THEN (xk * yy - yk * xy) / (xx * yy - xy * xy) END AS kb_per_expr,
    CASE WHEN xy * xy < 0.9999 * xx * yy
        THEN (yk * xx - xk * xy) / (xx * yy - xy * xy) END AS kb_per_match
FROM sums
