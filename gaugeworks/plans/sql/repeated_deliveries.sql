SELECT first(message_id ORDER BY arrived_at, message_id) AS first_message_id,
    count(*) AS deliveries,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    octet_length(payload) * (count(*) - 1) AS wasted_bytes
FROM raw_messages WHERE octet_length(payload) > 0
GROUP BY payload HAVING count(*) > 1
