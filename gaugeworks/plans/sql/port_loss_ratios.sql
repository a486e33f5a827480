-- uses: counter_steps
SELECT farm, host, component, port, direction,
    sum(increase) FILTER (metric = direction || '_pkts') AS packets,
    sum(increase) FILTER (metric = direction || '_drop') AS drops,
    sum(increase) FILTER (metric = direction || '_errs') AS errors,
    (drops + errors) / nullif(packets + drops + errors, 0) AS loss_ratio
FROM (SELECT *, unnest(['rx', 'tx']) AS direction FROM counter_steps
    WHERE family = 'ofctl_dump_ports')
GROUP BY farm, host, component, port, direction HAVING packets IS NOT NULL
