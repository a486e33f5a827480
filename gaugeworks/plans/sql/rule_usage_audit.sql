-- uses: resolve_farms
SELECT r.rule_rank, r.host_pattern, r.farm,
    count(DISTINCT m.host) AS matched_hosts,
    count(DISTINCT m.host) FILTER (m.rule_rank = r.rule_rank) AS won_hosts,
    count(*) FILTER (m.rule_rank = r.rule_rank) AS won_messages,
    CASE WHEN matched_hosts = 0 THEN 'unused' WHEN won_hosts = 0 THEN 'hidden'
        WHEN won_hosts < matched_hosts THEN 'partly_hidden' ELSE 'used' END AS verdict
FROM farm_rules r
LEFT JOIN resolve_farms m ON m.host <> '' AND r.host_pattern <> ''
    AND (r.host_pattern = 'default' OR contains(m.host, r.host_pattern))
GROUP BY r.rule_rank, r.host_pattern, r.farm
