"""Small, fuzzed versions of the input tables for edge-case testing. All data is synthetic.

Labels have low cardinality and include nulls and empty strings, so ties and duplicate keys are common.
Timestamps fall on and near window boundaries, lines are randomly corrupted, and one series is a hot key.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    BODIES,
    TIME,
    make_arrow_table,
    after_noon,
    make_status_line,
    make_record_payload,
)

HOSTS = ["north-1", "north-2", "North-1", 'so"uth\\\n試', "", None, "\U0001f600", "～"]
FARMS = ["a", "a", "a", "", None]
TIME_JITTER_SECONDS = [0, 0, 0, 0, 1e-6, -1e-6, 17, 150.5]

SIGNALS = [
    *(
        ("coverage", m, i, None, None)
        for m in ("x", None)
        for i in ("info_5s", "info_1m", "total")
    ),
    ("cluster", "term", None, None, None),
    ("cluster", "highest_log_index", None, None, None),
    ("cluster", "entries_not_yet_applied", None, None, None),
    ("stopwatch", "sync", None, "total_samples", None),
    ("stopwatch", "sync", None, "short_term_average", None),
    ("stopwatch", None, None, "percentile_95th", None),
    ("memory", "heap", None, None, None),
    ("memory", None, None, "", None),
    ("northd_status", None, None, None, None),
    *(
        ("inc_engine", "node", None, k, None)
        for k in ("recompute", "compute", "cancel", None)
    ),
    *(
        ("lflow_cache", metric, None, None, None)
        for metric in ("enable", "total", "mem_usage", "cache_expr", "cache_matches")
    ),
    ("dpctl_ct_stats", "tcp", None, None, None),
    *(
        ("fdb_stats", f"{m}_mac_entries", None, None, None)
        for m in ("current", "maximum")
    ),
    *(
        ("ofctl_dump_ports", metric, None, None, port)
        for metric in (
            "rx_pkts",
            "rx_drop",
            "rx_errs",
            "tx_pkts",
            "rx_bytes",
            "tx_bytes",
        )
        for port in ("1", None)
    ),
]

CORRUPTION_TOKENS = [
    *" \t\n\r\xa0\u2028]:|-.,/e9é?",
    "",
    "] ",
    ": ",
    "1e3",
    "9" * 30,
    "\U0001f600",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "Unknown",
    7,
    1.5,
    True,
    [],
    ["x"],
    {},
    {"name": 3},
    {"file": None},
]


def write_fuzzed_tables(output_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to a directory as Parquet files."""
    rng = random.Random(seed)
    patterns = [
        "north",
        "North",
        "-1",
        "",
        None,
        "試",
        "%",
        "th-2",
        "north",
        "\n",
        "default",
        "u",
    ]
    tables = {
        "raw_messages": _generate_topic_rows(
            rng, [_generate_message(rng) for _ in range(2500)]
        ),
        "metric_records": _generate_topic_rows(
            rng, [_generate_record(rng) for _ in range(1500)]
        ),
        "metric_history": _generate_history_rows(rng),
        "service_logs": _generate_log_rows(rng),
        "farm_rules": [
            {"host_pattern": p, "farm": rng.choice(["f", "g", None])} for p in patterns
        ],
        "proposed_farm_rules": [
            {
                "host_pattern": rng.choice([*patterns[:-2], f"rack{n}"]),
                "farm": f"hall-{n}",
            }
            for n in range(300)
        ],
        "farm_rule_files": [{"deployed_at": after_noon(0), "yaml_text": None}],
    }
    for name, rows in tables.items():
        table = make_arrow_table(name, rows)
        row_indices = list(range(table.num_rows))
        if name in ("metric_history", "service_logs"):
            row_indices += rng.sample(row_indices, len(row_indices) // 20)
        rng.shuffle(row_indices)
        pq.write_table(table.take(row_indices), output_dir / f"{name}.parquet")


def _generate_topic_rows(rng: random.Random, payloads: list) -> list[dict]:
    return [
        {
            "topic": rng.choice(["one", "two"]),
            "partition_id": rng.choice([0, 0, 0, 1, 5]),
            "msg_offset": rng.randrange(-70, 330),
            "arrived_at": after_noon(
                30 * rng.randrange(-40, 8) + rng.choice(TIME_JITTER_SECONDS)
            ),
            "payload": payload,
        }
        for payload in payloads + rng.sample(payloads, 50)
    ]


def _maybe_corrupt_json(rng: random.Random, text: str) -> str | None:
    """With 10% probability, mutate a JSON string, e.g. empty, truncate, duplicate or append to it."""
    corrupted = [
        None,
        "",
        " ",
        text[:-9],
        text + text,
        f"{text},1",
        f"{text}] x",
        f"[{text}]",
    ]
    return (
        rng.choice([*corrupted, "null", f"\n {text}\t"]) if rng.random() < 0.1 else text
    )


def _maybe_corrupt_fields(rng: random.Random, fields: dict, rate: float) -> dict:
    """Randomly drop fields or replace their values with edge cases of various types."""
    retained = {key: value for key, value in fields.items() if rng.random() > rate / 2}
    return {
        k: rng.choice(EDGE_CASE_VALUES) if rng.random() < rate else v
        for k, v in retained.items()
    }


def _generate_message(rng: random.Random) -> bytes | None:
    tag, body = rng.choice([*BODIES, ("LINK_PROBE", "peer 04 answered after 90 usec")])
    repeats = rng.choice([1, 1, 2, 3])
    time = rng.choice([TIME] * 6 + ["", "noon", "2025-02-30 12:00:00"])
    line = make_status_line(tag, body * repeats, time)
    for _ in range(rng.choice([0, 1, 1, 2])):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index]
            + rng.choice(CORRUPTION_TOKENS)
            + line[index + rng.choice([0, 0, 1, 2]) :]
        )
    host = rng.choice(HOSTS)
    path = rng.choice(["/a-b/c-d-e.log", "x-y", "-", "/a-b/c", ""])
    flat = {"hostname": host, "log_path": path}
    log = _maybe_corrupt_fields(
        rng, {"file": {"path": path}, "offset": 150 * rng.randrange(90)}, 0.03
    )
    nested = {"host": _maybe_corrupt_fields(rng, {"name": host}, 0.05), "log": log}
    metadata = rng.choice([flat, nested, {**flat, **nested, "host.name": "dotted"}])
    fields = _maybe_corrupt_fields(rng, {"message": line, **metadata}, 0.05)
    payload = _maybe_corrupt_json(
        rng, json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    )
    if payload is None:
        return None
    return payload.encode() + (b"\xff" if rng.random() < 0.01 else b"")


def _generate_record(rng: random.Random) -> str | None:
    base_labels = {"host": rng.choice(HOSTS), "farm": "a", "interval": "total"}
    labels = _maybe_corrupt_fields(rng, base_labels, 0.04)
    time = rng.choice(
        [f"2025-06-01 12:{rng.choice([0, 5, 10]):02d}:00"] * 8 + ["soon", 5]
    )
    reading = rng.choice([1, 1.0, 2.5, -3, 1e22, 10**30, "4", None, float("nan")])
    fields = json.loads(
        make_record_payload(
            reading, rng.choice(["memory"] * 8 + ["_x", "9x"]), time, **labels
        )
    )
    if rng.random() < 0.1:
        fields = {
            "command": "coverage",
            "time": time,
            **labels,
            "info_5s": 2,
            "total": reading,
        }
        fields.update(rng.choice([{}, {"value": reading}]))
    return _maybe_corrupt_json(
        rng, json.dumps(_maybe_corrupt_fields(rng, fields, 0.02))
    )


def _generate_history_rows(rng: random.Random) -> list[dict]:
    daemons = [
        (host, rng.choice(["d", "d", None]), rng.choice(FARMS)) for host in HOSTS * 2
    ]
    readings = [
        0.0,
        0.5,
        1.0,
        1.0,
        1.0,
        -1.0,
        2.0,
        3.0,
        8.0,
        None,
        float("nan"),
        float("inf"),
    ]
    rows = []

    def add_sample(daemon: tuple, signal: tuple, seconds: float) -> None:
        labels = (
            "host",
            "component",
            "farm",
            "family",
            "metric",
            "interval_label",
            "info",
            "port",
        )
        event_ts = rng.choice(
            [after_noon(seconds)] * 60 + [None, after_noon(seconds - 1748779200)]
        )
        delay = rng.choice([1, 1, 1, 1, 60, 600, 600.000001, -60, -61, 4000])
        reading = rng.choice(readings) if rng.random() < 0.97 else 1000.25
        timestamps = {"event_ts": event_ts, "arrived_at": after_noon(seconds + delay)}
        rows.append(
            {**dict(zip(labels, daemon + signal)), **timestamps, "reading": reading}
        )

    for daemon in daemons:
        for step in rng.sample(range(-30, 30), 24):
            seconds = 300 * step + rng.choice(TIME_JITTER_SECONDS)
            for signal in SIGNALS + rng.sample(SIGNALS, 3):
                add_sample(daemon, signal, seconds)
    for _ in range(len(rows) // 4):
        add_sample(daemons[0], rng.choice(SIGNALS[1:3]), rng.randrange(-50_000, 9000))
    rng.shuffle(rows)
    return rows


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rare_messages = [
        "service starting",
        "service stopped",
        "rule file missing",
        "records dropped",
        "Other",
    ]
    rows = []
    for _ in range(1500):
        timestamp = after_noon(
            60 * rng.randrange(-90, 90) + rng.choice(TIME_JITTER_SECONDS)
        ).isoformat()
        context = {
            "topic": "one",
            "partition": rng.randrange(2),
            "offset": rng.randrange(4),
            "message_count": rng.choice([1, 12, 2.0, 2**63]),
            **rng.choice(
                [{}, {}, {"consumer_group": f"g{rng.randrange(9)}", "error": "e"}]
            ),
        }
        fields = {
            "timestamp": rng.choice(
                [f"{timestamp}Z", f"{timestamp[:-6]}Z"] * 9 + [timestamp, "noon"]
            ),
            "level": rng.choice(["INFO", "WARNING", "ERROR", "CRITICAL", "error"]),
            "component": "reader",
            "message": rng.choice(
                ["message taken", "records sent"] * 9 + rare_messages
            ),
            "context": _maybe_corrupt_fields(rng, context, 0.04),
        }
        log_line = _maybe_corrupt_json(
            rng, json.dumps(_maybe_corrupt_fields(rng, fields, 0.02))
        )
        rows.append(
            {"instance_name": rng.choice(["i1", "i1", "i2", ""]), "log_line": log_line}
        )
    return rows
