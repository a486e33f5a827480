-- uses: extract_coverage
SELECT farm, metric, count(*) AS samples, count(DISTINCT host) AS hosts, avg(reading) AS mean_rate,
    max(reading) AS max_rate
FROM extract_coverage WHERE interval_label = 'info_1m'
GROUP BY ALL
