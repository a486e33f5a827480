"""Tests for envelope parsing, line classes and record serialization. Malformed inputs are synthetic."""

import json
import time

import pytest
from pyspark.sql.functions import array, unix_seconds

from gaugeworks.functions.numbers import matched_number
from gaugeworks.functions.text import count_capture_groups
from gaugeworks.model import SERIES
from gaugeworks.operators.conversion import (
    convert_messages,
    extract_gauges,
    extract_class_gauges,
)
from gaugeworks.operators.envelopes import parse_envelopes
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.line_classes import (
    BUILT_IN_CLASSES,
    LineClass,
    get_built_in_class,
    gauge,
    register,
)
from gaugeworks.operators.records import decode_records, record_json
from tests.builders import (
    BODIES,
    TIME,
    envelope,
    make_df,
    make_status_line,
    make_record_payload,
    make_rules_df,
)
from tests.comparison import assert_same_rows

STOPWATCH, ENGINE, CACHE, PORTS = (BODIES[n][1] for n in (4, 7, 8, 14))

# Maps each payload to its expected (fault, host, component).
ENVELOPES = {
    b'{"message":"m","hostname":"h","log_path":"/a/north-db-cluster.log"}': (
        None,
        "h",
        "north-db",
    ),
    b'{"message":"m","host":{"name":"h"},"log":{"file":{"path":"a-b"},"n":1}}': (
        None,
        "h",
        "a",
    ),
    b' {"message":"m"}\r\n': (None, "Unknown", None),
    b'{"message":"m","hostname":"Unknown","host":{"name":"h"}}': (None, "h", None),
    b'{"message":"m","hostname":null,"host":{"name":"h"}}': (None, None, None),
    b'{"message":"m","host":{"name":null}}': (None, None, None),
    b'{"message":"m","host":"text"}': ("bad_envelope", None, None),
    b'{"message":"m","hostname":"","host":7,"log_path":"/a-b/-c"}': (None, "", ""),
    b'{"message":"m","hostname":"first","hostname":"last"}': (None, "last", None),
    b'{"message":1,"message":"m","host":{"name":"a","name":"b"}}': (None, "b", None),
    b'{"\\u006dessage":"m","Hostname":"h"}': (None, "Unknown", None),
    b'{"message":"m","host":null}': ("bad_envelope", None, None),
    b'{"message":"m","hostname":5}': ("bad_envelope", None, None),
    b'{"message":"m","log_path":null}': ("bad_envelope", None, None),
    b'{"message":"m","log":{"file":[]}}': ("bad_envelope", None, None),
    b'{"message":null}': ("bad_envelope", None, None),
    b"null": ("bad_envelope", None, None),
    b'{"message":"m"} ack': ("invalid_json", None, None),
    b'{"message":"m"},0]': ("invalid_json", None, None),
    b'{"message":"m"}{"message":"m"}': ("invalid_json", None, None),
    b'{"message":"m","n":NaN}': ("invalid_json", None, None),
    b"{'message':'m'}": ("invalid_json", None, None),
    b" ": ("invalid_json", None, None),
    b'{"message":"\xff"}': ("undecodable", None, None),
    b"": ("empty", None, None),
    None: ("empty", None, None),
}

# Maps each line to its expected outcome or, when the outcome is "ok", its readings in order.
LINES = {
    make_status_line(*BODIES[0]): [1.5, 2.25, 3.125, 400],
    make_status_line("COVERAGE", "a\xa01.0/sec\t2.0/sec\n3.0/sec total: 4.9 more"): [
        1,
        2,
        3,
        4,
    ],
    make_status_line("COVERAGE", f"a 1.0/sec 2.0/sec 3.0/sec total: {'9' * 40}"): [
        1,
        2,
        3,
        1e40,
    ],
    make_status_line("COVERAGE", "a 1/sec 2.0/sec 3.0/sec total: 4"): "no_match",
    f"[COVERAGE] [{TIME}]a 1.0/sec 2.0/sec 3.0/sec total: 4": "no_match",
    make_status_line("CLUSTER", "Election timer:  -1.5e3\r\nTerm: 2"): [-1500],
    make_status_line("CLUSTER", "Log: [[10, 25, 99]]"): [10, 25],
    make_status_line("CLUSTER", "Log: [10,25]"): "parse_error",
    make_status_line("CLUSTER", "Term: 1d"): "parse_error",
    make_status_line("CLUSTER", "Term: 1: 2"): "no_records",
    make_status_line("CLUSTER", "Servers:"): "no_match",
    make_status_line("STOPWATCH", STOPWATCH * 2): [9, 8, 1, 7.5, 2.5, 3.25] * 2,
    make_status_line("STOPWATCH", STOPWATCH * 2, time="short"): [
        9,
        8,
        1,
        7.5,
        2.5,
        3.25,
    ],
    make_status_line("STOPWATCH", STOPWATCH.replace("7.5", "7e1")): [
        9,
        8,
        1,
        70,
        2.5,
        3.25,
    ],
    make_status_line(
        "STOPWATCH", STOPWATCH + STOPWATCH.replace("7.5", "7,5")
    ): "parse_error",
    f"[STOPWATCH] {STOPWATCH}": "parse_error",
    make_status_line("STOPWATCH", "idle"): "no_records",
    make_status_line("MEMORY", "a:1.5 b:-5 größe: 7 a:1b:2"): [1, 7, 1, 2],
    make_status_line("MEMORY", "a:1", time=f"{TIME}.123+00:30"): [30, 1],
    make_status_line("MEMORY", "--a-:1-b:2 -:3 \U0001d400x:4"): [1, 2, 4],
    make_status_line("MEMORY", "a:1", time=""): "no_records",
    make_status_line("NORTHD_STATUS", "Status: active now"): [1],
    make_status_line("NORTHD_STATUS", "Status: standby"): [0.5],
    make_status_line("NORTHD_STATUS", "Status: paused"): [-1],
    make_status_line("NORTHD_STATUS", "Status: Active"): [0],
    make_status_line("NORTHD_STATUS", "Status: "): "no_match",
    make_status_line("INC_ENGINE", f"{ENGINE}| Node: cut | - recompute: 1 {ENGINE}"): [
        2,
        30,
        1,
    ]
    * 2,
    make_status_line("INC_ENGINE", ENGINE + ENGINE.replace("30", "")): "parse_error",
    make_status_line("LFLOW_CACHE", CACHE): [1, 9, 8, 3, 5, 1, 64],
    make_status_line("LFLOW_CACHE", CACHE.replace("true", "True")): [
        0,
        9,
        8,
        3,
        5,
        1,
        64,
    ],
    make_status_line("LFLOW_CACHE", CACHE.replace("64", "")): "parse_error",
    make_status_line("LFLOW_CACHE", CACHE[:40]): "no_match",
    make_status_line("DPCTL_CT_STATS", "a:b: 7.9"): [7],
    make_status_line("DPCTL_CT_STATS", "tcp: -7"): "parse_error",
    make_status_line(*BODIES[10]): [12, 2048],
    make_status_line(*BODIES[11]): [2],
    make_status_line(
        "FDB_STATS", "Current static MAC entries in the table: 2"
    ): "no_records",
    make_status_line("FDB_STATS", "Total number of Port Moved MAC entries : -3"): [-3],
    make_status_line("FDB_STATS", "Total number of moves: 3"): "parse_error",
    make_status_line(
        "FDB_STATS", "Current/maximum MAC entries in the table: 12"
    ): "parse_error",
    make_status_line("OTHER_COUNT", "[] 012.7"): [12],
    make_status_line("OTHER_COUNT", "[two words] 1"): "no_match",
    make_status_line("OFCTL_DUMP_PORTS", PORTS): [
        1,
        2,
        3,
        -1,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
    ],
    f"[OFCTL_DUMP_PORTS][{TIME}] {PORTS}": "parse_error",
    make_status_line("coverage", BODIES[0][1]): "unknown_class",
    f" {make_status_line(*BODIES[0])}": "unknown_class",
    "": "unknown_class",
}


def make_messages_df(spark, lines, host="north-1"):
    return make_df(
        spark, "raw_messages", [{"payload": envelope(line, host)} for line in lines]
    )


@pytest.fixture(scope="module")
def rules(spark):
    return FarmRules(make_rules_df(spark, ("north", "n")))


@pytest.fixture(scope="module")
def opened(spark):
    messages_df = make_df(
        spark, "raw_messages", [{"payload": payload} for payload in ENVELOPES]
    )
    return dict(
        zip(
            ENVELOPES,
            parse_envelopes(messages_df.coalesce(1)).sort("message_id").collect(),
        )
    )


@pytest.fixture(scope="module")
def converted(spark):
    return {
        row.message: row
        for row in convert_messages(make_messages_df(spark, LINES)).collect()
    }


@pytest.mark.parametrize("payload", ENVELOPES)
def test_envelope_parsing(opened, payload):
    row = opened[payload]
    assert (row.fault, row.host, row.component) == ENVELOPES[payload]


@pytest.mark.parametrize("text", LINES)
def test_line_conversion(converted, text):
    row, expected = converted[text], LINES[text]
    if isinstance(expected, str):
        assert (row.outcome, row.record_count, row.gauges) == (expected, 0, None)
    else:
        assert (row.outcome, [value.reading for value in row.gauges]) == (
            "ok",
            expected,
        )


def test_long_lines_parse_fully_without_catastrophic_backtracking(spark):
    padding = " " * 200_000
    expected_counts = {
        make_status_line("OFCTL_DUMP_PORTS", PORTS * 2000): 24_000,
        make_status_line("MEMORY", "a-" * 200_000 + " last: 1"): 1,
        make_status_line("CLUSTER", "] x" * 100_000): 0,
        make_status_line("FDB_STATS", padding): 0,
        make_status_line(
            "INC_ENGINE", f"| Node:{padding}| - recompute:{padding}x {ENGINE}"
        ): 3,
    }
    start_time = time.monotonic()
    rows = (
        convert_messages(make_messages_df(spark, expected_counts))
        .sort("message_id")
        .select("record_count")
        .collect()
    )
    assert [count for (count,) in rows] == list(expected_counts.values())
    assert time.monotonic() - start_time < 90


def test_records_include_line_class_labels_in_order(spark, rules):
    gauges_df = extract_gauges(
        make_messages_df(
            spark, [make_status_line(*body) for body in BODIES], host=None
        ),
        rules,
    )
    first_payloads = (
        gauges_df.filter("ord = 1").sort("message_id").select(record_json()).collect()
    )
    records = [json.loads(payload) for (payload,) in first_payloads]
    assert records[1] == {
        "name": "cluster",
        "type": "gauge",
        "time": TIME,
        "labels": {
            "host": None,
            "component": "vswitch",
            "farm": "other",
            "metric": "term",
        },
        "values": {"doubleValue": 7},
    }
    assert all(
        list(record["labels"])[:3] == ["host", "component", "farm"]
        for record in records
    )
    assert [list(record["labels"].items())[3:] for record in records] == [
        [("metric", "frame_drop"), ("interval", "info_5s")],
        [("metric", "term")],
        [("metric", "entries_not_yet_applied")],
        [("metric", "lowest_log_index")],
        [("metric", "sync"), ("info", "total_samples")],
        [("metric", "heap-KB")],
        [],
        [("metric", "routes"), ("info", "recompute")],
        [("metric", "enable")],
        [("metric", "tcp")],
        [("metric", "current_mac_entries")],
        [("metric", "static_mac_entries")],
        [("metric", "learned_mac_entries")],
        [("metric", "rule_rows")],
        [("metric", "rx_pkts"), ("port", "3")],
    ]


def test_records_round_trip_through_json(spark, rules):
    overflow_lines = [
        make_status_line("CLUSTER", "Term: 1e400"),
        make_status_line("CLUSTER", "Term: -1e400"),
    ]
    gauges_df = extract_gauges(
        make_messages_df(spark, [*LINES, *overflow_lines], host='q"\\\n試'), rules
    )
    decoded_df = decode_records(gauges_df.select(record_json().alias("payload")))
    columns = [*SERIES, "sample_time", "reading"]
    assert_same_rows(decoded_df.select(columns), gauges_df.select(columns))


def test_only_valid_timestamps_become_event_times(spark):
    times = [
        TIME,
        "2025-02-30 00:00:00",
        "2025-06-01 24:00:00",
        "2025-06-01 12:00:60",
        f"{TIME}\n",
    ]
    records_df = make_df(
        spark,
        "metric_records",
        [{"payload": make_record_payload(1, time=t)} for t in times],
    )
    decoded_df = (
        decode_records(records_df).sort("record_id").select(unix_seconds("event_ts"))
    )
    assert [seconds for (seconds,) in decoded_df.collect()] == [
        1748779200,
        None,
        None,
        None,
        None,
    ]


def test_single_class_extraction_matches_json_escaped_tag(spark, rules):
    payload = envelope(make_status_line("CLUSTER", "Term: 7")).replace(
        b"[C", b"[\\u0043"
    )
    messages_df = make_df(spark, "raw_messages", [{"payload": payload}])
    assert (
        extract_class_gauges(messages_df, rules, get_built_in_class("CLUSTER"))
        .first()
        .reading
        == 7
    )


def test_custom_line_class_parses_repeated_blocks(spark, rules):
    queues_class = LineClass(
        "QUEUES",
        r"\[QUEUES\] \[(.*?)\]",
        lambda name, depth: array(gauge(matched_number(depth), "depth", port=name)),
        block=r"(?<name>q[0-9]+)=([0-9]*)",
    )
    lines = [
        make_status_line("QUEUES", "q1=5 q2=6"),
        make_status_line("QUEUES", "q1=5 q2="),
        make_status_line(*BODIES[1]),
    ]
    gauges_df = extract_gauges(
        make_messages_df(spark, lines), rules, register(queues_class)
    )
    actual = (
        gauges_df.sort("message_id", "ord")
        .select("family", "port", "reading")
        .collect()
    )
    assert actual == [("queues", "q1", 5), ("queues", "q2", 6), ("cluster", None, 7)]
    assert len(BUILT_IN_CLASSES) == 11


def test_register_rejects_duplicate_tag():
    with pytest.raises(ValueError, match="MEMORY"):
        register(get_built_in_class("MEMORY"))


def test_capture_group_count_ignores_escapes_and_character_classes():
    assert count_capture_groups(r"\((a)[(\]](?:b)(?<=c)(?<name>d)\\(e)") == 3
