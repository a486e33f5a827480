-- uses: message_outcomes, resolve_farms
SELECT *, messages / sum(messages) OVER (PARTITION BY farm, message_class) AS share
FROM (
    SELECT farm, CASE WHEN outcome <> 'unknown_class' THEN message_class END AS message_class,
        outcome,
        count(*) AS messages, sum(record_count)::BIGINT AS records, count(DISTINCT host) AS hosts
    FROM message_outcomes LEFT JOIN resolve_farms USING (message_id)
    GROUP BY 1, 2, 3
)
