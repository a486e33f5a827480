-- uses: points
WITH pairs AS (
    SELECT host, component, farm, interval_label, info, port, event_ts,
        max(reading) FILTER (metric = 'current_mac_entries') AS used,
        max(reading) FILTER (metric = 'maximum_mac_entries') AS room
    FROM points WHERE family = 'fdb_stats' GROUP BY ALL
)
SELECT farm, host, component, count(*) AS pairs, avg(used / room) AS mean_fill,
    max(used / room) AS peak_fill,
    count(*) FILTER (used >= room) AS full_pairs,
        min(event_ts) FILTER (used >= room) AS first_full_at
FROM pairs WHERE used IS NOT NULL AND room > 0 GROUP BY ALL
