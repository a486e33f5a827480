-- uses: resolve_farms
WITH hosts AS (SELECT host, farm, count(*) AS messages FROM resolve_farms GROUP BY ALL)
SELECT h.host, h.farm AS current_farm,
    coalesce(arg_min_null(r.farm, r.rule_rank), 'other') AS proposed_farm,
    min(r.rule_rank) AS proposed_rank, proposed_farm <> h.farm AS moves, h.messages
FROM hosts h
LEFT JOIN proposed_farm_rules r ON h.host <> '' AND r.host_pattern <> ''
    AND (r.host_pattern = 'default' OR contains(h.host, r.host_pattern))
GROUP BY h.host, h.farm, h.messages
