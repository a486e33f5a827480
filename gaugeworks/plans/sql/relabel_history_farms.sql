WITH placed AS (
    SELECT h.host, coalesce(arg_min_null(r.farm, r.rule_rank), 'other') AS farm
    FROM (SELECT DISTINCT host FROM metric_history) h
    LEFT JOIN proposed_farm_rules r ON h.host <> '' AND r.host_pattern <> ''
        AND (r.host_pattern = 'default' OR contains(h.host, r.host_pattern))
    GROUP BY h.host
)
SELECT DISTINCT s.sample_id, s.host, s.farm AS old_farm, p.farm,
    p.farm IS DISTINCT FROM s.farm AS changed
FROM metric_history s JOIN placed p ON s.host IS NOT DISTINCT FROM p.host
