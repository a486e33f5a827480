"""Tests for reports on small, hand-checkable inputs covering ties, nulls and boundary values."""

import json

from gaugeworks.analytics import (
    capacity,
    cardinality,
    control_plane,
    conversion_health,
    delivery,
    rule_audits,
)
from gaugeworks.analytics.shippers import find_shipper_file_gaps
from gaugeworks.operators.conversion import convert_messages
from gaugeworks.operators.envelopes import parse_valid_envelopes
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.gauges import build_scrape_snapshots
from gaugeworks.operators.records import decode_records, filter_valid_records
from tests.builders import (
    after_noon,
    envelope,
    make_df,
    make_status_line,
    make_record_payload,
    make_rules_df,
    sample,
)
from tests.comparison import to_sorted_rows


def make_series(
    family: str, readings: list, step_seconds: int = 300, **labels
) -> list[dict]:
    return [
        sample(step_seconds * n, reading, family, **labels)
        for n, reading in enumerate(readings)
    ]


def totals(readings: list, **labels) -> list[dict]:
    return make_series("coverage", readings, interval_label="total", **labels)


def history(spark, *row_lists: list[dict]):
    return make_df(spark, "metric_history", [row for rows in row_lists for row in rows])


def make_valid_records_df(spark, *arrivals: tuple[float, str]):
    rows = [
        {"arrived_at": after_noon(second), "payload": payload}
        for second, payload in arrivals
    ]
    return filter_valid_records(decode_records(make_df(spark, "metric_records", rows)))


def messages(spark, *payloads: bytes | None):
    rows = [
        {"payload": payload, "arrived_at": after_noon(n)}
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "raw_messages", rows)


def collect_columns(df, columns: str) -> list[tuple]:
    return to_sorted_rows(df.select(columns.split()))


def test_farm_totals_use_latest_reading_per_series_in_window(spark):
    frequent_series = make_series("memory", [1.0, 2.0, 4.0], 150)
    single_point_series = make_series("memory", [10.0], host="b")
    history_df = history(spark, frequent_series, single_point_series)
    actual = collect_columns(
        capacity.sum_gauges_by_farm(history_df),
        "window_start series_count total_reading",
    )
    assert actual == [(after_noon(0), 2, 12), (after_noon(300), 1, 4)]


def test_outliers_require_more_than_five_mads_and_at_least_five_peers(spark):
    readings_by_farm = {
        "on": [9, 10, 10, 11, 15],
        "past": [9, 10, 10, 11, 16],
        "small": [9, 10, 11, 99],
    }
    rows = [
        sample(0, float(reading), "memory", farm=farm, host=f"{farm}{n}")
        for farm, readings in readings_by_farm.items()
        for n, reading in enumerate(readings)
    ]
    result_df = capacity.detect_memory_outliers(history(spark, rows)).filter(
        "reading > 11"
    )
    assert collect_columns(result_df, "farm peer_median peer_mad is_outlier") == [
        ("on", 10, 1, False),
        ("past", 10, 1, True),
        ("small", 10.5, 1, False),
    ]


def test_memory_growth_requires_three_points_with_valid_timestamps(spark):
    history_df = history(
        spark,
        make_series("memory", [0.0, 900.0, 1800.0], 1800, host="leak"),
        make_series("memory", [0.1] * 3, host="flat"),
        make_series("memory", [1.0, 2.0], host="short"),
        [sample(0, 3.0, "memory", host="short", event_ts=after_noon(-86_400))],
    )
    actual = collect_columns(
        capacity.memory_growth(history_df), "host last_reading growth_per_hour"
    )
    assert actual == [("flat", 0.1, 0), ("leak", 1800, 1800)]


def test_mac_table_utilization_and_cache_usage_require_complete_reports(spark):
    history_df = history(
        spark,
        make_series("fdb_stats", [4.0, 8.0, 5.0, 8.0], metric="current_mac_entries"),
        make_series("fdb_stats", [8.0, 8.0, 0.0], metric="maximum_mac_entries"),
        make_series("lflow_cache", [1.0, 1.0, 0.0, 1.0], metric="enable"),
        make_series("lflow_cache", [10.0, 30.0, 99.0], metric="total"),
        make_series("lflow_cache", [30.0, 50.0, 99.0, 99.0], metric="mem_usage"),
    )
    utilization_df = capacity.compute_mac_table_utilization(history_df).drop(
        "farm", "host", "component"
    )
    assert to_sorted_rows(utilization_df) == [(2, 0.75, 1, 1, after_noon(300))]
    assert to_sorted_rows(capacity.compute_flow_cache_usage(history_df)) == [
        (None, after_noon(0), 3, 1, 20, 50, 2)
    ]


def test_elections_are_keyed_by_term_and_impact_windows_are_half_open(spark):
    latencies = {-601: 99.0, -600: 2.0, 299: 4.0, 300: 10.0, 1200: 99.0}
    history_df = history(
        spark,
        make_series("cluster", [3.0, 5.0, 5.0], metric="term", host="a"),
        make_series("cluster", [3.0, 3.0, 3.0, 5.0], metric="term", host="lagging"),
        [
            sample(s, ms, "stopwatch", info="short_term_average")
            for s, ms in latencies.items()
        ],
    )
    assert to_sorted_rows(control_plane.detect_cluster_elections(history_df)) == [
        (None, None, 1, 5, 3, after_noon(300), 2)
    ]
    impact = to_sorted_rows(control_plane.compute_election_latency_impact(history_df))
    assert impact == [(None, None, 1, after_noon(300), 2, 3, 1, 10)]


def test_replication_lag_and_role_counts_use_latest_reading_per_member_in_window(spark):
    history_df = history(
        spark,
        make_series("cluster", [50.0, 20.0], 100, metric="highest_log_index", host="a"),
        make_series("cluster", [27.0], metric="highest_log_index"),
        make_series("northd_status", [1.0, 1.0, -1.0], host="a"),
        make_series("northd_status", [0.5, 1.0, 0.25], host="b"),
    )
    lag = collect_columns(
        control_plane.compute_replication_lag(history_df), "host members entries_behind"
    )
    assert lag == [("a", 2, 7), (None, 2, 0)]
    assert to_sorted_rows(
        control_plane.count_northd_roles(history_df).drop("farm")
    ) == [
        (after_noon(0), 1, 1, 0, 0, "healthy"),
        (after_noon(300), 2, 0, 0, 0, "several_active"),
        (after_noon(600), 0, 0, 1, 1, "none_active"),
    ]


def test_series_counts_distinguish_null_from_empty_and_ignore_duplicates(spark):
    history_df = history(
        spark,
        make_series("memory", [1.0, None], 3600, host="a"),
        make_series("memory", [1.0], host=""),
        make_series("memory", [1.0]),
    )
    duplicated_df = history_df.union(history_df)
    catalog = collect_columns(
        cardinality.build_series_catalog(duplicated_df), "host samples last_arrival"
    )
    assert catalog == [
        ("", 1, after_noon(1)),
        ("a", 2, after_noon(3601)),
        (None, 1, after_noon(1)),
    ]
    assert to_sorted_rows(cardinality.compute_label_cardinality(duplicated_df)) == [
        ("memory", "host", 2, 2, "", 1)
    ]
    churn = to_sorted_rows(
        cardinality.compute_series_churn(duplicated_df).drop("family", "farm")
    )
    assert churn == [(after_noon(0), 3, 3, 2), (after_noon(3600), 1, 0, 0)]
    assert to_sorted_rows(cardinality.find_heavy_hitters(duplicated_df, one_in=2)) == [
        ("a", "memory", 4, 8)
    ]


def test_scrape_size_matches_exposition_bytes_and_label_set_ties_break_by_name(spark):
    records_df = make_valid_records_df(
        spark,
        (1, make_record_payload(1e21, host='é"')),
        (2, make_record_payload(9)),
        (3, make_record_payload(2.5)),
    )
    exposition_text = '# TYPE memory gauge\nmemory{host="é\\""} 1.0E21\nmemory{} 2.5\n'
    sizes = to_sorted_rows(
        cardinality.compute_scrape_sizes(build_scrape_snapshots(records_df))
    )
    assert sizes == [(after_noon(60), "memory", 2, 1, len(exposition_text.encode()))]
    label_sets = to_sorted_rows(cardinality.summarize_family_label_sets(records_df))
    assert label_sets == [("memory", "", 1, 2, True), ("memory", "host", 1, 1, False)]


def test_shipper_gaps_distinguish_rotation_from_data_loss_and_resends_from_new_lines(
    spark,
):
    def make_payload(path, offset, second, body):
        timestamp = (
            "unreadable          "[:19]
            if second is None
            else f"{after_noon(second):%Y-%m-%d %H:%M:%S}"
        )
        log = {"offset": offset, "file": {"path": path}}
        line = make_status_line("X", body, timestamp).ljust(49)
        return json.dumps({"message": line, "host": {"name": "h"}, "log": log}).encode()

    entries_by_path = {
        "gap": [(9000, 0, "a"), (9200, 2, "c"), (9050, 1, "b")],
        "huge": [(0, 0, "a"), (2**63 - 1, 1, "b")],
        "resent": [(0, 0, "a"), (50, 1, "b"), (0, 0, "a")],
        "rotated": [(0, 0, "a"), (50, 1, "b"), (0, 2, "c"), (50, 3, "d")],
        "rotated at once": [(7_000_000, 0, "a"), (0, 0, "b")],
        "untimed": [(0, -9000, "a"), (50, None, "b"), (100, -8000, "c")],
    }
    messages_df = messages(
        spark,
        *(
            make_payload(path, *entry)
            for path, entries in entries_by_path.items()
            for entry in entries
        ),
    )
    gaps_df = find_shipper_file_gaps(messages_df)
    assert collect_columns(
        gaps_df, "log_path lines resent_lines rotations missing_bytes"
    ) == [
        ("gap", 3, 0, 0, 100),
        ("huge", 2, 0, 0, 2**63 - 51),
        ("resent", 2, 1, 0, 0),
        ("rotated", 4, 0, 1, 0),
        ("rotated at once", 2, 0, 1, 0),
        ("untimed", 3, 0, 0, 0),
    ]


def test_detects_offset_gaps_and_duplicate_deliveries(spark):
    records = [
        (0, 62, b"ab"),
        (0, 63, b"ab"),
        (0, 64, b""),
        (0, 64, b""),
        (0, 200, b"ab"),
    ]
    records.append((1, 5, None))
    rows = [
        dict(zip(("partition_id", "msg_offset", "payload"), record))
        for record in records
    ]
    messages_df = make_df(spark, "raw_messages", rows)
    audit = collect_columns(
        delivery.audit_topic_partitions(messages_df),
        "partition_id missing_offsets holes load_ratio",
    )
    assert audit == [(0, 135, 1, 5 / 3), (1, 0, 0, 1 / 3)]
    assert to_sorted_rows(delivery.find_duplicate_deliveries(messages_df)) == [
        (1, 3, after_noon(0), after_noon(0), 4)
    ]


def test_only_strictly_older_samples_are_out_of_order(spark):
    timestamps = [
        f"2025-06-01 12:00:{second}" for second in ("30", "30", "10", "xx", "20")
    ]
    records_df = make_valid_records_df(
        spark, *((0, make_record_payload(1, time=ts)) for ts in timestamps)
    )
    actual = collect_columns(
        delivery.find_out_of_order_updates(records_df), "record_id seconds_behind"
    )
    assert actual == [(3, 20), (5, 10)]


def test_delays_reporting_gaps_and_conflicts_at_boundary_values(spark):
    arrivals = [(0, -1, 1.0), (0, 60, 1.0), (449, 510, 1.0), (449, 961, 2.0)]
    history_df = history(
        spark,
        [
            sample(s, reading, "memory", arrived_at=after_noon(arrival))
            for s, arrival, reading in arrivals
        ],
        [sample(0, 1.0, "memory", host="gone", event_ts=None)],
    )
    delays = collect_columns(
        delivery.delivery_delay(history_df),
        "samples max_delay late_samples future_samples",
    )
    assert delays == [(4, 512, 2, 1)]
    gaps = to_sorted_rows(delivery.reporting_gaps(history_df))
    assert gaps == [
        ("gone", after_noon(1), None, 960),
        (None, after_noon(510), after_noon(961), 451),
    ]
    assert to_sorted_rows(delivery.find_conflicting_samples(history_df)) == [
        (None, "memory", 2, 2, 1, after_noon(449), 0.5)
    ]


def test_conversion_outcome_counts_and_unparsed_line_summary(spark):
    lines = [
        make_status_line("CLUSTER", "Term: 1"),
        make_status_line("CLUSTER", "Term 22"),
        make_status_line("CLUSTER", "Term  3"),
    ]
    converted_df = convert_messages(
        messages(spark, *map(envelope, lines), envelope("[NEW]", None), None)
    )
    rules = FarmRules(make_rules_df(spark, ("north", "n")))
    assert to_sorted_rows(
        conversion_health.count_conversion_outcomes(converted_df, rules)
    ) == [
        ("n", "CLUSTER", "no_match", 2, 0, 1, 2 / 3),
        ("n", "CLUSTER", "ok", 1, 1, 1, 1 / 3),
        ("other", None, "unknown_class", 1, 0, 0, 1),
        (None, None, "empty", 1, 0, 0, 1),
    ]
    assert to_sorted_rows(conversion_health.unparsed_line_shapes(converted_df)) == [
        ("no_match", "[CLUSTER] [#-#-# #:#:#] Term #", 2, 1, 2),
        ("unknown_class", "[NEW]", 1, 0, 4),
    ]


def test_dotted_and_nested_keys_count_once_per_message(spark):
    messages_df = messages(
        spark, b'{"host.name": "a", "host": {"name": "b"}}', b'{"host": null}', b"[1]"
    )
    assert collect_columns(
        conversion_health.profile_envelope_keys(messages_df),
        "key_path json_type messages",
    ) == [
        ("host", "null", 1),
        ("host", "object", 1),
        ("host.name", "string", 1),
    ]


def test_rule_usage_audit_and_change_impact(spark):
    hosts = ("ab", "ab", "b", None)
    envelopes_df = parse_valid_envelopes(
        messages(spark, *(envelope("", host) for host in hosts))
    )
    rules_df = make_rules_df(
        spark, ("a", "x"), ("b", "y"), ("a", "z"), ("c", "z"), (None, "z")
    )
    audit_df = rule_audits.audit_rule_usage(envelopes_df, rules_df)
    assert collect_columns(audit_df, "rule_rank won_messages verdict") == [
        (1, 2, "used"),
        (2, 1, "partly_hidden"),
        (3, 0, "hidden"),
        (4, 0, "unused"),
        (5, 0, "unused"),
    ]
    proposed_rules = FarmRules(make_rules_df(spark, ("default", "y")))
    assert to_sorted_rows(
        rule_audits.compute_rule_change_impact(
            envelopes_df, FarmRules(rules_df), proposed_rules
        )
    ) == [
        ("ab", "x", "y", 1, True, 2),
        ("b", "y", "y", 1, False, 1),
        (None, "other", "other", None, False, 1),
    ]


def test_host_farm_history_breaks_ties_by_highest_sample_id_and_treats_null_as_a_farm(
    spark,
):
    observations = [(0, "a"), (4000, "b"), (4000, "a"), (8000, None), (9000, "a")]
    history_df = history(
        spark,
        [sample(s, 1.0, "memory", host="h", farm=farm) for s, farm in observations],
    )
    assert collect_columns(
        rule_audits.build_host_farm_history(history_df),
        "valid_from valid_to farm observations",
    ) == [
        (after_noon(0), after_noon(8000), "a", 2),
        (after_noon(8000), after_noon(9000), None, 1),
        (after_noon(9000), None, "a", 1),
    ]
