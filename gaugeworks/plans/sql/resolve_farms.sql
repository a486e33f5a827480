-- uses: normalise_envelopes
SELECT e.message_id, e.host, coalesce(arg_min_null(r.farm, r.rule_rank), 'other') AS farm,
    min(r.rule_rank) AS rule_rank
FROM normalise_envelopes e
LEFT JOIN farm_rules r ON e.host <> '' AND r.host_pattern <> ''
    AND (r.host_pattern = 'default' OR contains(e.host, r.host_pattern))
GROUP BY e.message_id, e.host
