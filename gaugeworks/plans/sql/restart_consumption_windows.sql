-- uses: message_outcomes
WITH timed AS (
    SELECT message_id, time_bucket(INTERVAL 1 HOUR, max(arrived_at) OVER (), 'UTC') AS last_hour,
        (epoch_us(arrived_at) - epoch_us(last_hour)) / 1e6 AS second,
        CASE WHEN second >= 30 THEN 3 WHEN second >= 0 THEN 2
            WHEN second >= -3600 AND second < -60 THEN 1 END AS run_no
    FROM raw_messages
)
SELECT message_id, run_no,
    strftime((last_hour AT TIME ZONE 'UTC') - to_hours((run_no = 1)::INTEGER), '%d%m%Y-%H')
        AS window_name,
    CASE WHEN run_no IS NULL THEN 0 ELSE record_count END AS published
FROM timed JOIN message_outcomes USING (message_id)
