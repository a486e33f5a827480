-- uses: counter_steps
WITH ports AS (
    SELECT farm, host, component, port,
        coalesce(sum(increase) FILTER (metric = 'rx_bytes'), 0) AS rx_bytes,
        coalesce(sum(increase) FILTER (metric = 'tx_bytes'), 0) AS tx_bytes,
        8 * max(increase / elapsed_seconds) AS peak_bits_per_second
    FROM counter_steps WHERE family = 'ofctl_dump_ports' AND metric IN ('rx_bytes', 'tx_bytes')
        GROUP BY ALL
)
SELECT farm,
    (row_number() OVER (PARTITION BY farm
        ORDER BY rx_bytes + tx_bytes DESC, host NULLS LAST, component NULLS LAST,
            port NULLS LAST))::INTEGER
        AS place,
    host, component, port, rx_bytes, tx_bytes, peak_bits_per_second
FROM ports QUALIFY place <= 10
