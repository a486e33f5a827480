-- uses: normalise_envelopes
-- One row per line of a built-in class. sample_time is null if the line doesn't match, and each
-- gauge is a list of texts: metric, interval_label, info, port and the number.
SELECT message_id, g.time AS sample_time,
    [[g.name, 'info_5s', NULL, NULL, g.a], [g.name, 'info_1m', NULL, NULL, g.b],
     [g.name, 'info_1h', NULL, NULL, g.c], [g.name, 'total', NULL, NULL, g.total]] AS gauges
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[COVERAGE\] \[(.*?)\] (\S+)[\t-\r\x{85}\pZ]+(\d+\.\d+)/sec'
        || '[\t-\r\x{85}\pZ]+(\d+\.\d+)/sec[\t-\r\x{85}\pZ]+(\d+\.\d+)/sec'
        || '[\t-\r\x{85}\pZ]+total: (\d+)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'name', 'a', 'b', 'c', 'total'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'COVERAGE'
)
UNION ALL
SELECT message_id, g.time,
    CASE WHEN g.title IN ('Term', 'Election timer', 'Entries not yet committed',
            'Entries not yet applied', 'Disconnections')
        THEN [[replace(lower(g.title), ' ', '_'), NULL, NULL, NULL, g.value]]
        WHEN g.title = 'Log'
        THEN [['lowest_log_index', NULL, NULL, NULL, string_split(trim(g.value, '[]'), ', ')[1]],
              ['highest_log_index', NULL, NULL, NULL, string_split(trim(g.value, '[]'), ', ')[2]]]
        ELSE [] END
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[CLUSTER\] \[(.*?)\] (.*): (.*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'title', 'value'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'CLUSTER'
)
UNION ALL
SELECT message_id, sample_time, flatten([
    [[b.name, NULL, 'total_samples', NULL, b.samples], [b.name, NULL, 'maximum', NULL, b.most],
     [b.name, NULL, 'minimum', NULL, b.least], [b.name, NULL, 'percentile_95th', NULL, b.tail],
     [b.name, NULL, 'short_term_average', NULL, b.short],
     [b.name, NULL, 'long_term_average', NULL, b.long]] FOR b IN blocks])
FROM (
    SELECT message_id,
        regexp_extract_all(message, '\[STOPWATCH\][\t-\r\x{85}\pZ]*\[(.*?)\]', 1)[1] AS sample_time,
        regexp_extract_all(substr(message, 34), replace(replace(
        '\|~Statistics for ''(\S*)''~\|~Total samples: (\d*)~\|~Maximum: (\d*) msec ~'
        || '\|~Minimum: (\d*) msec~\|~95th percentile: (\d*.\d*) msec~'
        || '\|~Short term average: (\d*.\d*) msec~\|~Long term average: (\d*.\d*) msec',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['name', 'samples', 'most', 'least', 'tail', 'short', 'long']) AS blocks
    FROM normalise_envelopes WHERE message_class = 'STOPWATCH'
)
UNION ALL
SELECT message_id, sample_time, [[b.name, NULL, NULL, NULL, b.number] FOR b IN blocks]
FROM (
    SELECT message_id,
        regexp_extract_all(message, '\[MEMORY\][\t-\r\x{85}\pZ]*\[(.*?)\]', 1)[1] AS sample_time,
        regexp_extract_all(substr(message, 31), replace(replace(
        '([\pL\pN_][\pL\pN_-]*):~(\d+)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['name', 'number']) AS blocks
    FROM normalise_envelopes WHERE message_class = 'MEMORY'
)
UNION ALL
SELECT message_id, g.time, [[NULL, NULL, NULL, NULL,
    CASE g.word WHEN 'active' THEN '1' WHEN 'standby' THEN '0.5' WHEN 'paused' THEN '-1'
        ELSE '0' END]]
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[NORTHD_STATUS\] \[(.*?)\] Status: (\S+)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'word'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'NORTHD_STATUS'
)
UNION ALL
SELECT message_id, sample_time, flatten([
    [[b.name, NULL, 'recompute', NULL, b.recompute], [b.name, NULL, 'compute', NULL, b.compute],
     [b.name, NULL, 'cancel', NULL, b.cancel]] FOR b IN blocks])
FROM (
    SELECT message_id,
        regexp_extract_all(message, '\[INC_ENGINE\][\t-\r\x{85}\pZ]*\[(.*?)\]', 1)[1]
            AS sample_time,
        regexp_extract_all(message, replace(replace(
        '\|~Node:~(\S*)~\|~-~recompute:~(\d*)~\|~-~compute:~(\d*)~\|~-~cancel:~(\d*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['name', 'recompute', 'compute', 'cancel']) AS blocks
    FROM normalise_envelopes WHERE message_class = 'INC_ENGINE'
)
UNION ALL
SELECT message_id, g.time,
    [['enable', NULL, NULL, NULL, CASE g.enabled WHEN 'true' THEN '1' ELSE '0' END],
     ['high_watermark', NULL, NULL, NULL, g.mark], ['total', NULL, NULL, NULL, g.total],
     ['cache_expr', NULL, NULL, NULL, g.expr], ['cache_matches', NULL, NULL, NULL, g.matches],
     ['trim_count', NULL, NULL, NULL, g.trims], ['mem_usage', NULL, NULL, NULL, g.memory]]
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[LFLOW_CACHE\]~\[(.*?)\]~\|~Enabled~:~(\S*)~\|~high-watermark~:~(\d*)~'
        || '\|~total~:~(\d*)~\|~cache-expr~:~(\d*)~\|~cache-matches~:~(\d*)~'
        || '\|~trim count~:~(\d*)~\|~Mem usage \(KB\)~:~(\d*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'enabled', 'mark', 'total', 'expr', 'matches', 'trims', 'memory'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'LFLOW_CACHE'
)
UNION ALL
SELECT message_id, g.time, [[g.name, NULL, NULL, NULL, g.number]]
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[DPCTL_CT_STATS\]~\[(.*?)\]~(\S*):~(\d*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'name', 'number'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'DPCTL_CT_STATS'
)
UNION ALL
SELECT message_id, g.time,
    CASE WHEN g.title = 'Current/maximum MAC entries in the table'
        THEN [['current_mac_entries', NULL, NULL, NULL, regexp_extract(g.value, '^(\d+)/\d+', 1)],
              ['maximum_mac_entries', NULL, NULL, NULL, regexp_extract(g.value, '^\d+/(\d+)', 1)]]
        WHEN g.title = 'Current static MAC entries in the table '
        THEN [['static_mac_entries', NULL, NULL, NULL, regexp_extract(g.value, '^[+-]?\d+$')]]
        WHEN regexp_matches(g.title, '^Total number of .* MAC entries')
        THEN [[replace(lower(regexp_extract(g.title, '^Total number of (.* MAC entries)', 1)), ' ',
            '_'),
               NULL, NULL, NULL, regexp_extract(g.value, '^[+-]?\d+$')]]
        WHEN starts_with(g.title, 'Total number of ') THEN [[NULL, NULL, NULL, NULL, NULL]]
        ELSE [] END
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[FDB_STATS\]~\[(.*?)\]~(.*):~(\S*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'title', 'value'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'FDB_STATS'
)
UNION ALL
SELECT message_id, g.time, [[g.name, NULL, NULL, NULL, g.number]]
FROM (
    SELECT message_id, regexp_extract_all(message, replace(replace(
        '^\[OTHER_COUNT\]~\[(.*?)\]~\[(\S*?)\]~(\d*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['time', 'name', 'number'])[1] AS g
    FROM normalise_envelopes WHERE message_class = 'OTHER_COUNT'
)
UNION ALL
SELECT message_id, sample_time, flatten([
    [['rx_pkts', NULL, NULL, b.port, b.rx_pkts], ['rx_bytes', NULL, NULL, b.port, b.rx_bytes],
     ['rx_drop', NULL, NULL, b.port, b.rx_drop], ['rx_errs', NULL, NULL, b.port, b.rx_errs],
     ['rx_frame', NULL, NULL, b.port, b.rx_frame], ['rx_over', NULL, NULL, b.port, b.rx_over],
     ['rx_crc', NULL, NULL, b.port, b.rx_crc], ['tx_pkts', NULL, NULL, b.port, b.tx_pkts],
     ['tx_bytes', NULL, NULL, b.port, b.tx_bytes], ['tx_drop', NULL, NULL, b.port, b.tx_drop],
     ['tx_errs', NULL, NULL, b.port, b.tx_errs],
         ['tx_coll', NULL, NULL, b.port, b.tx_coll]] FOR b IN blocks])
FROM (
    SELECT message_id,
        regexp_extract_all(message, '\[OFCTL_DUMP_PORTS\] \[(.*?)\]', 1)[1] AS sample_time,
        regexp_extract_all(message, replace(replace(
        'port~(\S*):~rx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), frame=(\S*), '
        || 'over=(\S*), crc=(\S*)~'
        || '\|~tx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), coll=(\S*)',
        '~', '[\t-\r\x{85}\pZ]*'), '\S', '[^\t-\r\x{85}\pZ]'),
        ['port', 'rx_pkts', 'rx_bytes', 'rx_drop', 'rx_errs', 'rx_frame', 'rx_over', 'rx_crc',
         'tx_pkts', 'tx_bytes', 'tx_drop', 'tx_errs', 'tx_coll']) AS blocks
    FROM normalise_envelopes WHERE message_class = 'OFCTL_DUMP_PORTS'
)
