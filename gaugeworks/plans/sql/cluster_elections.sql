-- uses: points
SELECT farm, component, (row_number() OVER terms - 1)::INTEGER AS election_no, reading AS term,
    lag(reading) OVER terms AS previous_term, min(event_ts) AS first_seen,
        count(DISTINCT host) AS members
FROM points
WHERE family = 'cluster' AND metric = 'term'
    AND abs(epoch_us(event_ts) - epoch_us(arrived_at)) <= 86400e6
GROUP BY farm, component, reading
WINDOW terms AS (PARTITION BY farm, component ORDER BY reading)
QUALIFY election_no > 0
