SELECT host, family, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM metric_history GROUP BY host, family
QUALIFY rows_estimate >= 0.005 * total_rows
