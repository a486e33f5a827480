SELECT sha256(to_json([family, host, component, farm, metric, interval_label, info, port])::VARCHAR)
    AS series_key,
    family, host, component, farm, metric, interval_label, info, port,
        count(DISTINCT sample_id) AS samples,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM metric_history GROUP BY ALL
