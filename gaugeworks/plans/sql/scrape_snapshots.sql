-- uses: valid_records
SELECT scrape_at, family, host, component, farm, metric, interval_label, info, port, reading,
    arrived_at AS updated_at
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') + to_minutes(unnest([0, 1, 2]))
        AS scrape_at
    FROM valid_records
)
WHERE arrived_at BETWEEN scrape_at - INTERVAL 60 SECOND AND scrape_at
QUALIFY row_number() OVER (PARTITION BY scrape_at, family, host, component, farm, metric,
    interval_label, info, port
    ORDER BY arrived_at DESC, record_id DESC) = 1
