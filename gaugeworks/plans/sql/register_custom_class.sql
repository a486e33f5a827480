-- uses: backfill_metrics_table
SELECT * EXCLUDE (arrived_at, event_ts) FROM backfill_metrics_table
UNION ALL
SELECT message_id, 1, 'link_probe', host, component, farm, 'peer_' || g.peer, NULL, NULL, NULL,
    g.time, g.number::DOUBLE
FROM (
    SELECT message_id, component, regexp_extract_all(message,
        '^\[LINK_PROBE\] \[(.*?)\] peer (\d+) answered after (\d+) usec',
            ['time', 'peer', 'number'])[1] AS g
    FROM normalise_envelopes
)
JOIN resolve_farms USING (message_id)
WHERE g IS NOT NULL
