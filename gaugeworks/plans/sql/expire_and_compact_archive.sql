-- uses: points
SELECT * FROM points
WHERE arrived_at >= (
    SELECT time_bucket(INTERVAL 1 HOUR, max(arrived_at), 'UTC') - INTERVAL 2 HOUR
    FROM metric_history
)
