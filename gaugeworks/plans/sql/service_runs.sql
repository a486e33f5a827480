-- uses: parse_service_logs
WITH numbered AS (
    SELECT *, (count(*) FILTER (message = 'service starting')
        OVER (PARTITION BY instance_name ORDER BY logged_at, line_id))::INTEGER AS run_no
    FROM parse_service_logs WHERE readable
)
SELECT instance_name, run_no, min(logged_at) AS started_at, max(logged_at) AS last_line_at,
    any_value(consumer_group ORDER BY logged_at, line_id) AS consumer_group,
    count(*) FILTER (message = 'message taken') AS taken,
    bool_or(message = 'rule file missing') AS without_rules,
    CASE WHEN bool_or(message = 'service stopped') THEN 'clean'
        WHEN lead(run_no) OVER runs IS NULL THEN 'running' ELSE 'crashed' END AS ending,
    lead(min(logged_at)) OVER runs AS next_started_at
FROM numbered WHERE run_no > 0
GROUP BY instance_name, run_no
WINDOW runs AS (PARTITION BY instance_name ORDER BY run_no)
