-- uses: points
WITH states AS (
    SELECT *, CASE reading WHEN 1 THEN 'active' WHEN 0.5 THEN 'standby' WHEN -1 THEN 'paused'
        ELSE 'other' END
        AS state
    FROM points WHERE family = 'northd_status'
)
SELECT sample_id, farm, host, component, event_ts AS changed_at, lag(state)
    OVER series AS from_state,
    state AS to_state, lag(event_ts) OVER series AS previous_ts
FROM states
WINDOW series AS (PARTITION BY family, host, component, farm, metric, interval_label, info, port
    ORDER BY event_ts)
QUALIFY from_state <> to_state
