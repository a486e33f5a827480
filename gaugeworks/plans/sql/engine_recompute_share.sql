-- uses: counter_steps
SELECT farm, metric, time_bucket(INTERVAL 1 HOUR, event_ts, 'UTC') AS hour_start,
    coalesce(sum(increase) FILTER (info = 'recompute'), 0) AS recomputes,
    coalesce(sum(increase) FILTER (info = 'compute'), 0) AS computes,
    coalesce(sum(increase) FILTER (info = 'cancel'), 0) AS cancels,
    recomputes / nullif(recomputes + computes, 0) AS recompute_share
FROM counter_steps WHERE family = 'inc_engine' AND info IN ('recompute', 'compute', 'cancel')
GROUP BY 1, 2, 3
