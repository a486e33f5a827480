"""Tests that incremental updates keep tables correct while processing only changed data."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index
from gaugeworks.functions.clock import DAY, HOUR
from gaugeworks.jobs.archive import HourlyRollup
from gaugeworks.jobs.backfill import MetricsBackfill
from gaugeworks.jobs.retention import SampleArchive
from gaugeworks.operators.farms import FarmRules
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import VersionedTable
from gaugeworks.streaming.record_monitors import GaugeExpiries
from gaugeworks.streaming.sample_monitors import BacklogAlerts
from gaugeworks.streaming.service import StreamSettings
from tests.builders import (
    make_arrow_table,
    after_noon,
    write_topic_file,
    envelope,
    make_df,
    make_status_line,
    make_record_payload,
    make_rules_df,
    sample,
)
from tests.comparison import to_sorted_rows


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(
        **{n: str(tmp_path / n) for n in ("source", "output", "checkpoint")}
    )


@pytest.fixture
def partitions_read(monkeypatch) -> set[str]:
    """Record the time period of every partition requested through VersionedTable.read."""
    periods = set()

    def read_spy(table, partitions=None, original=VersionedTable.read):
        partitions = None if partitions is None else list(partitions)
        periods.update(
            f.rpartition("=")[2].split("_")[0] for f in table.folders(partitions)
        )
        return original(table, partitions)

    monkeypatch.setattr(VersionedTable, "read", read_spy)
    return periods


def records(
    spark,
    arrival_seconds: int,
    *timed_readings: tuple[int, float],
    name: str = "memory",
    **labels,
):
    payloads = [
        make_record_payload(r, name, f"{after_noon(s):%Y-%m-%d %H:%M:%S}", **labels)
        for s, r in timed_readings
    ]
    rows = [
        {"payload": payload, "arrived_at": after_noon(arrival_seconds)}
        for payload in payloads
    ]
    return make_df(spark, "metric_records", rows)


def test_rollup_includes_late_row_without_rewriting_unaffected_hours(spark, tmp_path):
    def append_and_refresh(rows, first_id):
        write_topic_file(
            tmp_path / "odd name", make_arrow_table("metric_history", rows, first_id)
        )
        rollup = HourlyRollup(spark, str(tmp_path / "rollup"))
        rollup.refresh(
            tables.read(spark, str(tmp_path / "odd name"), tables.METRIC_HISTORY_SCHEMA)
        )
        return rollup.table

    append_and_refresh(
        [sample(HOUR * hour, 1.0, "memory") for hour in (-1023, 0, 1, 2, 3)], 1
    )
    table = append_and_refresh([sample(HOUR + 5, 9.0, "memory")], 10)
    rollup_rows = table.read().sort("hour_start").collect()
    assert [row.mean_reading for row in rollup_rows] == [1, 1, 5, 1, 1]
    assert sorted(table.changed_since(1)) == ["2025-06-01T1300", "2025-06-01T1500"]


def test_backfill_can_reprocess_single_day(spark, tmp_path):
    payload = envelope(make_status_line("CLUSTER", "Term: 1"))
    rows = [
        {"payload": payload, "arrived_at": after_noon(second)} for second in (0, DAY)
    ]
    messages_df = make_df(spark, "raw_messages", rows)
    job = MetricsBackfill(spark, str(tmp_path))
    job.run(messages_df, FarmRules(make_rules_df(spark, ("north", "old"))))
    job.run(
        messages_df,
        FarmRules(make_rules_df(spark, ("north", "new"))),
        day=date(2025, 6, 2),
    )
    assert to_sorted_rows(job.metrics().select("message_id", "farm")) == [
        (1, "old"),
        (2, "new"),
    ]
    assert job.metrics(date(2025, 6, 1)).count() == 1


def test_maintenance_expires_compacts_and_quarantines_idempotently(spark, tmp_path):
    rows = [
        sample(-9 * HOUR, 1.0, "memory", arrived_at=after_noon(0)),
        sample(-9 * HOUR, 2.0, "memory"),
        sample(-2 * HOUR - 1, 3.0, "memory"),
        sample(-2 * HOUR - 2, 4.0, "memory"),
        sample(5, None, "memory"),
        sample(-8 * HOUR, None, "memory"),
        sample(6, 7.0, "memory", event_ts=None),
    ]
    archive = SampleArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add(make_df(spark, "metric_history", rows))
        archive.maintain(2 * HOUR)
    reopened_archive = SampleArchive(spark, str(tmp_path))
    reopened_archive.maintain(2 * HOUR)
    assert reopened_archive.samples.version == archive.samples.version
    assert to_sorted_rows(reopened_archive.samples.read().select("sample_id")) == [(3,)]
    assert to_sorted_rows(reopened_archive.quarantine.read().select("sample_id")) == [
        (5,),
        (7,),
    ]


def test_new_sample_reprocesses_only_recent_partitions_of_long_history(
    spark, settings, partitions_read
):
    def process_batch(first_id, *readings):
        metric = "entries_not_yet_applied"
        rows = [
            sample(s, r, "cluster", metric=metric, host=host) for host, s, r in readings
        ]
        write_topic_file(
            Path(settings.source), make_arrow_table("metric_history", rows, first_id)
        )
        partitions_read.clear()
        BacklogAlerts(spark, settings).start().awaitTermination()
        days_read = {name for name in partitions_read if name.startswith("2025")}
        alerts_df = BacklogAlerts(spark, settings).read()
        return days_read, to_sorted_rows(
            alerts_df.select("host", "fired_at", "resolved_at", "points")
        )

    old_alert = ("b", after_noon(2), after_noon(3), 3)
    sustained_backlog = [("a", day * DAY, 1.0) for day in range(100)]
    process_batch(
        1,
        *sustained_backlog,
        *(("b", second, float(second < 3)) for second in range(4)),
    )
    days_read, alerts = process_batch(200, ("a", 99 * DAY + 1, 0.0))
    assert days_read == {"2025-09-07", "2025-09-08"}
    assert alerts == [
        ("a", after_noon(2 * DAY), after_noon(99 * DAY + 1), 100),
        old_alert,
    ]
    _, alerts = process_batch(201, ("a", 1, 0.0))
    assert alerts == [
        ("a", after_noon(3 * DAY), after_noon(99 * DAY + 1), 99),
        old_alert,
    ]


def test_expiry_is_appended_once_and_retracted_only_if_late_record_changes_it(
    spark, settings
):
    batches = [[(0, "a"), (0, "b"), (100, "c")], [(200, "d")], [(30, "a"), (150, "c")]]
    for batch_id, arrivals in enumerate(batches):
        rows = [
            {"arrived_at": after_noon(s), "payload": make_record_payload(s, host=host)}
            for s, host in arrivals
        ]
        write_topic_file(
            Path(settings.source),
            make_arrow_table("metric_records", rows, 10 * batch_id),
        )
        job = GaugeExpiries(spark, settings)
        job.start().awaitTermination()
    batch_id = substring_index("batch", "-", -1).cast("int")
    assert to_sorted_rows(
        job.events().select(batch_id, "host", "expired_at", "retracted")
    ) == [
        (0, "a", after_noon(60), False),
        (0, "b", after_noon(60), False),
        (1, "c", after_noon(160), False),
        (2, "a", after_noon(60), True),
        (2, "a", after_noon(90), False),
        (2, "c", after_noon(160), True),
    ]
    assert to_sorted_rows(job.read().select("host", "updates")) == [("a", 2), ("b", 1)]
