-- uses: points
WITH reports AS (
    SELECT host, component, farm, interval_label, info, port, event_ts,
        max(reading) FILTER (metric = 'enable') AS flag,
        max(reading) FILTER (metric = 'total') AS total,
        max(reading) FILTER (metric = 'mem_usage') AS kilobytes
    FROM points WHERE family = 'lflow_cache' GROUP BY ALL
)
SELECT farm, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start, count(*) AS reports,
    count(*) FILTER (flag <> 1) AS disabled_reports, avg(total) FILTER (flag = 1) AS mean_entries,
    max(kilobytes) FILTER (flag = 1) AS peak_kb,
    sum(kilobytes) FILTER (flag = 1) / nullif(sum(total) FILTER (flag = 1), 0) AS kb_per_entry
FROM reports WHERE flag + total + kilobytes IS NOT NULL GROUP BY ALL
