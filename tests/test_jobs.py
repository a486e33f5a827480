"""Tests for batch write jobs: reruns, failure handling and output file contents."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gaugeworks.jobs import archive, backfill
from gaugeworks.model import SERIES
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.points import points
from gaugeworks.operators.records import decode_records
from gaugeworks.session import setting
from gaugeworks.sources import tables
from tests.builders import after_noon, make_df, make_rules_df, sample
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return tables.metric_history(spark, str(odd_dir))


def test_backfill_accounts_for_each_message_exactly_once_across_reruns(
    spark, odd_dir, tmp_path
):
    messages_df = tables.raw_messages(spark, str(odd_dir))
    for _ in range(2):
        job = backfill.MetricsBackfill(spark, str(tmp_path / "backfill"))
        job.run(messages_df, FarmRules(make_rules_df(spark, ("north", "n"))))
        quarantine_table = backfill.quarantine(
            messages_df, str(tmp_path / "quarantine")
        )
    converted_ids_df = job.metrics().filter("ord = 1").select("message_id")
    processed_ids_df = converted_ids_df.union(job.rejects().select("message_id"))
    assert_same_rows(processed_ids_df, messages_df.select("message_id"))
    expected_rejects_df = messages_df.join(converted_ids_df, "message_id", "left_anti")
    assert_same_rows(job.rejects().select(messages_df.columns), expected_rejects_df)
    assert_same_rows(quarantine_table.read(), job.rejects())


def test_upgraded_records_are_valid_and_decode_to_same_values(
    spark, data_root, tmp_path
):
    records_df = tables.metric_records(spark, str(data_root / "sf0.01"))
    upgraded_df = backfill.upgrade_records(records_df, str(tmp_path)).read()
    columns = ["record_id", *SERIES, "sample_time", "reading"]
    decoded_df = decode_records(upgraded_df.select("record_id", "payload"))
    assert not upgraded_df.isEmpty()
    assert_same_rows(decoded_df.select(columns), upgraded_df.select(columns))


@pytest.mark.parametrize("cut", [-60_000, 1, 4321.5])
def test_incremental_rollup_matches_full_recompute_for_any_cutoff(
    spark, history, tmp_path, cut
):
    archive.HourlyRollup(spark, str(tmp_path)).refresh(history, until=after_noon(cut))
    for _ in range(2):
        rollup = archive.HourlyRollup(spark, str(tmp_path))
        rollup.refresh(history)
    assert_same_rows(
        rollup.table.read(), archive.compute_hourly_statistics(points(history))
    )


def test_relabelling_changes_only_farm(spark, history, tmp_path):
    rules = FarmRules(make_rules_df(spark, ("north", "n")))
    first_run_df = archive.relabel_farms(history, rules, str(tmp_path / "once")).read()
    restored_df = first_run_df.withColumn("farm", col("old_farm")).drop("old_farm")
    assert_same_rows(restored_df, history.distinct())
    second_run_df = archive.relabel_farms(
        first_run_df, rules, str(tmp_path / "twice")
    ).read()
    assert_same_rows(second_run_df.drop("old_farm"), first_run_df.drop("old_farm"))


def test_export_is_sorted_by_series_and_time_across_files(spark, history, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        output_dir = archive.export_exposition(history, str(tmp_path)).path
    part_files = sorted(Path(output_dir).glob("part-*"))
    lines = b"".join(part.read_bytes() for part in part_files).split(b"\n")[:-1]
    sort_keys = [
        (series, int(time))
        for series, _, time in (line.rsplit(b" ", 2) for line in lines)
    ]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)


def test_sketches_estimate_cardinality_for_any_range_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [
        sample(n / 6, 1.0, "memory", farm=None if n % 1000 else "small")
        | {"host" if n % 2 else "port": str(n % 40_000 // 2)}
        for n in range(60_000)
    ]
    history_df = make_df(spark, "metric_history", rows)
    sketches = archive.SeriesSketches(spark, str(tmp_path))
    sketches.build(history_df)
    estimates = to_sorted_rows(sketches.estimates())
    assert len(estimates) == 2 * 3 + 2 + 3 + 1
    for scope, farm, hour, estimate in estimates:
        distinct_series = {
            (row["farm"], row.get("host"), row.get("port"))
            for row in rows
            if ("farm" not in scope or row["farm"] == farm)
            and ("hour" not in scope or row["arrived_at"].hour == hour.hour)
        }
        assert estimate == pytest.approx(len(distinct_series), rel=0.03)
    one_hour_row = (
        sketches.estimates(since=after_noon(3600), until=after_noon(7200))
        .filter("scope = 'all'")
        .first()
    )
    assert one_hour_row.series_estimate == pytest.approx(3600 * 6, rel=0.03)
    sketches.build(history_df.union(history_df).repartition(40))
    assert to_sorted_rows(sketches.estimates()) == estimates
