"""Regex patterns for probe log lines, and the label values that dashboards expect for them.

Every line has the form ``[CLASS] [time] body``. The timestamp is the first capture group of each
class's pattern and is not validated. Groups that allow zero digits let a line match and then fail
as a parse error, which distinguishes a malformed number from a line in a different format.

Patterns run in Unicode mode to match Unicode whitespace. Digits are written ``[0-9]`` because only
ASCII digits can be cast to a number.

Possessive quantifiers and atomic groups don't change what matches. They prevent catastrophic
backtracking on malformed lines, such as those with a very long token or run of whitespace.

Skip patterns serve the same purpose. When a match attempt fails inside a long token, every later
attempt that starts in that token must also fail, so the token is skipped.
"""

_BLANKS = r"[^\S\n]*+"


def _time(skip_pattern: str) -> str:
    """Return a lazy timestamp capture group that consumes ``skip_pattern`` matches atomically."""
    return rf"((?>{skip_pattern}|.)*?)"


def _rest_of_word(prefix: str) -> str:
    """Return a pattern that consumes a token except for a suffix that could start a new match."""
    return rf"\S*(?=\S{{{len(prefix)}}})"


# Event counter: five-second, one-minute and one-hour rates, plus the total.
COVERAGE = (
    r"\[COVERAGE\] \[(.*?)\] (\S+)\s+([0-9]+\.[0-9]+)/sec\s+([0-9]+\.[0-9]+)/sec"
    r"\s+([0-9]+\.[0-9]+)/sec\s+total: ([0-9]+)"
)
COVERAGE_INTERVALS = ("info_5s", "info_1m", "info_1h", "total")

# One status field of a database cluster member. Only the titles below have numeric values.
CLUSTER = r"\[CLUSTER\] \[(?>(.*?)\] )(.*): (.*)"
CLUSTER_NUMERIC_TITLES = (
    "Term",
    "Election timer",
    "Entries not yet committed",
    "Entries not yet applied",
    "Disconnections",
)
CLUSTER_LOG_TITLE = "Log"
CLUSTER_LOG_METRICS = ("lowest_log_index", "highest_log_index")

# Timings, one block per operation. The search skips the usual length of the tag and timestamp.
STOPWATCH = r"\[STOPWATCH\]\s*\[(.*?)\]"
STOPWATCH_SKIP = 33
STOPWATCH_BLOCK = (
    r"\|\s*Statistics for '(\S*)'\s*\|\s*Total samples: ([0-9]*)\s*"
    r"\|\s*Maximum: ([0-9]*) msec \s*\|\s*Minimum: ([0-9]*) msec\s*"
    r"\|\s*95th percentile: ([0-9]*+.[0-9]*+|[0-9]++) msec\s*"
    r"\|\s*Short term average: ([0-9]*+.[0-9]*+|[0-9]++) msec\s*"
    r"\|\s*Long term average: ([0-9]*+.[0-9]*+|[0-9]++) msec"
)
STOPWATCH_STATISTICS = (
    "total_samples",
    "maximum",
    "minimum",
    "percentile_95th",
    "short_term_average",
    "long_term_average",
)

# Memory usage as name:number pairs. The search skips the usual length of the tag and timestamp.
# Names exclude leading hyphens and only match from the start of a word or the end of a pair.
MEMORY = r"\[MEMORY\]\s*\[(.*?)\]"
MEMORY_SKIP = 30
_NAME_CHARACTER = r"[\p{L}\p{N}_-]"
MEMORY_BLOCK = rf"(?:\G|(?<!{_NAME_CHARACTER}))-*+({_NAME_CHARACTER}++):\s*+([0-9]+)"

# The role of a control daemon.
NORTHD_STATUS = r"\[NORTHD_STATUS\] \[(.*?)\] Status: (\S+)"

# Run counts, one block per node of the incremental engine.
INC_ENGINE = r"\[INC_ENGINE\]\s*\[(.*?)\]"
INC_ENGINE_BLOCK = (
    r"\|\s*Node:\s*+(\S*)\s*\|\s*-\s*recompute:\s*+([0-9]*)\s*"
    r"\|\s*-\s*compute:\s*+([0-9]*)\s*\|\s*-\s*cancel:\s*+([0-9]*)"
)
INC_ENGINE_SKIP_PATTERN = r"\|\s*Node:\s*+" + _rest_of_word("|Node:")
INC_ENGINE_RUN_KINDS = ("recompute", "compute", "cancel")

# The seven fields of the flow cache.
_CACHE_TIME = _time(
    _BLANKS.join([r"\]", r"\|", "Enabled", ":", _rest_of_word("]|Enabled:")])
)
LFLOW_CACHE = (
    rf"\[LFLOW_CACHE\]\s*\[{_CACHE_TIME}\]\s*\|\s*Enabled\s*:\s*+(\S*)\s*"
    r"\|\s*high-watermark\s*:\s*+([0-9]*)\s*\|\s*total\s*:\s*+([0-9]*)\s*"
    r"\|\s*cache-expr\s*:\s*+([0-9]*)\s*\|\s*cache-matches\s*:\s*+([0-9]*)\s*"
    r"\|\s*trim count\s*:\s*+([0-9]*)\s*\|\s*Mem usage \(KB\)\s*:\s*+([0-9]*)"
)
LFLOW_CACHE_METRICS = (
    "enable",
    "high_watermark",
    "total",
    "cache_expr",
    "cache_matches",
    "trim_count",
    "mem_usage",
)

# Tracked connection count for one protocol.
_CONNECTIONS_TIME = _time(r"\]" + _BLANKS + _rest_of_word("]"))
DPCTL_CT_STATS = rf"\[DPCTL_CT_STATS\]\s*\[{_CONNECTIONS_TIME}\]\s*+(\S*):\s*+([0-9]*)"

# One MAC table statistic. The trailing space in FDB_STATIC_TITLE is intentional.
_MAC_TABLE_TIME = _time(r"\].*(?=\])")
FDB_STATS = rf"\[FDB_STATS\]\s*\[{_MAC_TABLE_TIME}\]\s*+(.*):\s*+(\S*)"
FDB_OCCUPANCY_TITLE = "Current/maximum MAC entries in the table"
FDB_OCCUPANCY_VALUE = r"\A([0-9]+)/([0-9]+)"
FDB_OCCUPANCY_METRICS = ("current_mac_entries", "maximum_mac_entries")
FDB_STATIC_TITLE = "Current static MAC entries in the table "
FDB_STATIC_METRIC = "static_mac_entries"
FDB_EVENT_PREFIX = "Total number of "
FDB_EVENT_TITLE = rf"(?s)\A{FDB_EVENT_PREFIX}(.* MAC entries)"

# Any other named count.
OTHER_COUNT = r"\[OTHER_COUNT\]\s*\[(.*?)\]\s*\[(\S*?)\]\s*+([0-9]*)"

# Switch port counters, one block per port. Unsupported counters are printed as "?".
OFCTL_DUMP_PORTS = r"\[OFCTL_DUMP_PORTS\] \[(.*?)\]"
PORT_BLOCK = (
    r"port\s*+(\S*):\s*"
    r"rx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), frame=(\S*), over=(\S*), crc=(\S*)\s*"
    r"\|\s*tx pkts=(\S*), bytes=(\S*), drop=(\S*), errs=(\S*), coll=(\S*)"
)
PORT_SKIP_PATTERN = r"port\s*+" + _rest_of_word("port")
PORT_METRICS = (
    "rx_pkts",
    "rx_bytes",
    "rx_drop",
    "rx_errs",
    "rx_frame",
    "rx_over",
    "rx_crc",
    "tx_pkts",
    "tx_bytes",
    "tx_drop",
    "tx_errs",
    "tx_coll",
)
UNKNOWN_PORT_COUNTER = -1.0
