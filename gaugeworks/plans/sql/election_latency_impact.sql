-- uses: cluster_elections
SELECT e.farm, e.component, e.election_no, e.first_seen,
    count(*) FILTER (event_ts < first_seen) AS points_before,
    avg(reading) FILTER (event_ts < first_seen) AS mean_before,
    count(*) FILTER (event_ts >= first_seen) AS points_after,
    avg(reading) FILTER (event_ts >= first_seen) AS mean_after
FROM cluster_elections e
LEFT JOIN (SELECT * FROM points WHERE family = 'stopwatch' AND info = 'short_term_average') t
    ON t.farm IS NOT DISTINCT FROM e.farm
    AND event_ts >= first_seen - INTERVAL 15 MINUTE AND event_ts < first_seen + INTERVAL 15 MINUTE
GROUP BY ALL
