"""Test that streaming results are unaffected by batching, input order, restarts or batch replay."""

import json
import logging
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.analytics import service_logs
from gaugeworks.model import SERIES
from gaugeworks.plans import streams
from gaugeworks.streaming import exporter, record_monitors, restarts, sample_monitors
from gaugeworks.streaming.service import StreamSettings, stop_after_batch
from tests.builders import (
    make_arrow_table,
    after_noon,
    write_topic_file,
    envelope,
    make_df,
    make_status_line,
    make_record_payload,
    sample,
)
from tests.comparison import assert_same_rows, to_sorted_rows, run_reference_sql

PUBLISHED_COLUMNS = [*SERIES, "sample_time", "reading"]
MONITORS = {
    "stream_reject_rate": (record_monitors.RejectRate, "raw_messages"),
    "stream_latest_gauges": (record_monitors.GaugeFeed, "metric_records"),
    "stream_distinct_samples": (record_monitors.DistinctSamples, "metric_records"),
    "stream_gauge_expiries": (record_monitors.GaugeExpiries, "metric_records"),
    "stream_farm_windows": (sample_monitors.FarmWindows, "metric_history"),
    "stream_status_changes": (sample_monitors.StatusChanges, "metric_history"),
    "stream_backlog_alerts": (sample_monitors.BacklogAlerts, "metric_history"),
}


@pytest.fixture
def folders(tmp_path) -> dict:
    names = ("source", "output", "checkpoint")
    return {**{name: str(tmp_path / name) for name in names}, "batch_size": 1}


@pytest.fixture
def run_roughly(odd_dir, folders, monkeypatch):
    """Run a service on out-of-order input, with a restart and a failure before a batch commits."""

    def failing_foreach_batch(
        writer, process_batch, foreach_batch=DataStreamWriter.foreachBatch
    ):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return foreach_batch(writer, process_batch_then_fail)

    def run(table_name: str, start_query) -> None:
        rows = pq.read_table(odd_dir / f"{table_name}.parquet")
        unsorted_rows = rows.slice(0, len(rows) // 4)
        sorted_rows = rows.slice(len(unsorted_rows)).sort_by("arrived_at")
        source_dir = Path(folders["source"])
        write_topic_file(source_dir, sorted_rows.slice(0, len(sorted_rows) // 2))
        start_query().awaitTermination()
        write_topic_file(source_dir, sorted_rows.slice(len(sorted_rows) // 2))
        write_topic_file(source_dir, unsorted_rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def make_term_messages(*seconds: int):
    payload = envelope(make_status_line("CLUSTER", "Term: 1"))
    rows = [
        {"message_id": s, "arrived_at": after_noon(s), "payload": payload}
        for s in seconds
    ]
    return make_arrow_table("raw_messages", rows)


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_matches_reference_sql(spark, odd_dir, folders, run_roughly, name):
    monitor_cls, table_name = MONITORS[name]
    settings = StreamSettings(**folders)
    run_roughly(table_name, lambda: monitor_cls(spark, settings).start())
    assert_same_rows(
        monitor_cls(spark, settings).read(), run_reference_sql(name, odd_dir)
    )


def test_published_json_matches_row_columns(spark, data_root):
    published_df = streams.publish_records_stream(spark, str(data_root / "sf0.001"))
    expected = run_reference_sql(
        "backfill_metrics_table", data_root / "sf0.001"
    ).select(PUBLISHED_COLUMNS)
    assert_same_rows(published_df.select(PUBLISHED_COLUMNS), expected)
    for row in published_df.collect():
        record = json.loads(row.record_json)
        assert (record["name"], record["labels"]["host"]) == (row.family, row.host)
        assert record["values"] == {"doubleValue": row.reading}


def test_exposition_has_type_line_per_family_and_omits_expired_gauges(spark, folders):
    # The host name with special characters and the malformed last record are synthetic.
    arrivals = [
        (-0.000001, make_record_payload(1, "memory", host="expired")),
        (
            0,
            make_record_payload(
                2.5,
                "memory",
                host='a"b\\c\nd',
                metric="",
                interval="total",
                component="c",
            ),
        ),
        (30, make_record_payload(3, "memory_total")),
        (30, make_record_payload(4, "memory", host="z").replace("4", "-1e999")),
        (60, "not a record"),
    ]
    rows = [
        {"arrived_at": after_noon(second), "payload": payload}
        for second, payload in arrivals
    ]
    write_topic_file(Path(folders["source"]), make_arrow_table("metric_records", rows))
    settings = exporter.ExporterSettings(**folders)
    exporter.start_exporter(spark, settings).awaitTermination()
    parts = sorted(Path(settings.output, "exposition").glob("part-*"))
    assert "".join(part.read_text() for part in parts) == (
        "# TYPE memory gauge\n"
        'memory{component="c",host="a\\"b\\\\c\\nd",interval="total",metric=""} 2.5\n'
        'memory{host="z"} -Inf\n'
        "# TYPE memory_total gauge\n"
        "memory_total{} 3.0\n"
    )


def test_gauges_expire_by_the_wall_clock_when_input_stops(spark, folders):
    write_topic_file(
        Path(folders["source"]),
        make_arrow_table("metric_records", [{"payload": make_record_payload(1)}]),
    )
    settings = exporter.ExporterSettings(
        **folders, trigger_seconds=0.5, wall_clock=True
    )
    query = exporter.start_exporter(spark, settings)

    def is_exposition_empty() -> bool:
        exposition = exporter.exposition(spark, settings)
        return exposition.exists() and exposition.read().isEmpty()

    deadline = time.monotonic() + 90
    while not is_exposition_empty() and time.monotonic() < deadline:
        query.awaitTermination(1)
    stop_after_batch(query)
    assert is_exposition_empty()


def test_expired_gauges_are_evicted_from_state(spark, folders):
    arrivals = [(0, "gone"), (60, "gone"), (120.000001, "here")]
    rows = [
        {"arrived_at": after_noon(s), "payload": make_record_payload(s, host=host)}
        for s, host in arrivals
    ]
    write_topic_file(Path(folders["source"]), make_arrow_table("metric_records", rows))
    monitor = record_monitors.GaugeExpiries(spark, StreamSettings(**folders))
    monitor.start().awaitTermination()
    expired_df = monitor.read().select(
        "host", "alive_from", "expired_at", "updates", "last_reading"
    )
    assert to_sorted_rows(expired_df) == [
        ("gone", after_noon(0), after_noon(120), 2, 60)
    ]
    assert [row.host for row in monitor.open_lives().collect()] == ["here"]


def test_early_and_late_samples_are_written_to_side_output_once(spark, folders):
    rows = [
        sample(
            0, 1.0, "coverage", interval_label="info_1m", arrived_at=after_noon(delay)
        )
        for delay in (-60.5, -60, 600, 600.5)
    ]
    for _ in range(2):
        write_topic_file(
            Path(folders["source"]), make_arrow_table("metric_history", rows)
        )
    monitor = sample_monitors.FarmWindows(spark, StreamSettings(**folders))
    monitor.start().awaitTermination()
    assert to_sorted_rows(monitor.untimely().select("sample_id")) == [(1,), (4,)]
    assert [row.samples for row in monitor.read().collect()] == [2, 2, 2]


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_rollout_resumes_without_applying_rules_retroactively(
    spark, folders, caplog, monkeypatch, inline_limit
):
    monkeypatch.setattr("gaugeworks.operators.farms.INLINE_RULE_LIMIT", inline_limit)

    def make_rule_file(second, farm):
        yaml_text = farm and f"farm_rules: [{{pattern: north, farm: {farm}}}]"
        return {"deployed_at": after_noon(second), "yaml_text": yaml_text}

    rule_files = [
        make_rule_file(10, "lost-tie"),
        make_rule_file(10, "first"),
        make_rule_file(30, None),
        make_rule_file(40, "second"),
    ]
    settings = StreamSettings(**folders)
    for num_deployed, arrival_seconds in [
        (2, (5, 10, 20)),
        (4, (29, 30, 45)),
        (4, (15, 50)),
    ]:
        write_topic_file(Path(settings.source), make_term_messages(*arrival_seconds))
        deployed_df = make_df(spark, "farm_rule_files", rule_files[:num_deployed])
        restarts.start_tagging(deployed_df, settings).awaitTermination()
    assert to_sorted_rows(restarts.read_tagged(spark, settings).drop("host")) == [
        (5, None, "other"),
        (10, 2, "first"),
        (15, 2, "first"),
        (20, 2, "first"),
        (29, 2, "first"),
        (30, 3, "other"),
        (45, 4, "second"),
        (50, 4, "second"),
    ]
    assert "rule file missing" in caplog.text


def test_rollout_of_sample_rule_files_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    rule_files = pq.read_table(data_dir / "farm_rule_files.parquet").to_pylist()
    messages = pq.read_table(data_dir / "raw_messages.parquet").to_pylist()
    arrival_times = {
        message["message_id"]: message["arrived_at"] for message in messages
    }
    for rule_file in rule_files:
        try:
            entries = yaml.safe_load(rule_file["yaml_text"])["farm_rules"]
            rule_file["rules"] = [
                (entry.get("pattern"), entry.get("farm")) for entry in entries
            ]
        except (yaml.YAMLError, AttributeError, KeyError, TypeError):
            rule_file["rules"] = []
    expected = []
    for message_id, host, *_ in to_sorted_rows(
        run_reference_sql("normalise_envelopes", data_dir)
    ):
        deployed_files = [
            rule_file
            for rule_file in rule_files
            if rule_file["deployed_at"] <= arrival_times[message_id]
        ]
        rule_file = max(deployed_files, key=lambda x: (x["deployed_at"], x["file_id"]))
        matching_farms = [
            f
            for p, f in rule_file["rules"]
            if host and p and (p == "default" or p in host)
        ]
        expected.append(
            (
                message_id,
                host,
                rule_file["file_id"],
                (matching_farms and matching_farms[0]) or "other",
            )
        )
    assert (
        to_sorted_rows(streams.restart_with_new_rules(spark, str(data_dir))) == expected
    )
