-- uses: counter_steps
SELECT (3 - grouping(farm) - grouping(component) - grouping(metric))::INTEGER AS depth, farm,
    component, metric,
    sum(increase) AS event_count, count(DISTINCT host) AS hosts
FROM counter_steps WHERE family = 'coverage' AND interval_label = 'total'
GROUP BY ROLLUP (farm, component, metric) HAVING count(*) > 0
