-- uses: points
WITH RECURSIVE loads AS (
    SELECT farm, host, time_bucket(INTERVAL 5 MINUTE, event_ts, 'UTC') AS window_start,
        avg(reading) AS load
    FROM points WHERE family = 'coverage' AND interval_label = 'info_1m' AND host IS NOT NULL
        GROUP BY ALL
), links AS (
    SELECT a.farm, a.host, b.host AS partner
    FROM loads a JOIN loads b ON a.farm IS NOT DISTINCT FROM b.farm
        AND a.window_start = b.window_start
    GROUP BY a.farm, a.host, b.host
    HAVING count(*) >= 12 AND min(a.load) < max(a.load) AND min(b.load) < max(b.load)
        AND corr(a.load, b.load) >= 0.8
), reached AS (
    SELECT DISTINCT farm, host, host AS other FROM loads
    UNION
    SELECT r.farm, r.host, l.partner
    FROM reached r JOIN links l ON r.farm IS NOT DISTINCT FROM l.farm AND r.other = l.host
)
SELECT farm, host, min(other) AS group_host, count(*) AS group_size FROM reached GROUP BY ALL
