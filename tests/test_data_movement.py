"""Tests for shuffle behavior and partition sizing. All samples and lines are synthetic."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gaugeworks import session
from gaugeworks.functions.clock import DAY, HOUR
from gaugeworks.jobs.archive import export_exposition
from gaugeworks.operators import placement
from gaugeworks.operators.points import points
from gaugeworks.plans import archive as queries
from gaugeworks.plans.gauges import merge_records_into_history
from gaugeworks.sources import tables
from tests.builders import (
    make_arrow_table,
    write_topic_file,
    make_record_payload,
    sample,
)
from tests.comparison import to_sorted_rows

HOSTS = "abcd"
SECONDS = [start + 300 * step for start in (0, HOUR, DAY) for step in range(10)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return a data directory whose history has four increasing counters, with every sample duplicated."""
    rows = [
        sample(s, float(s), "inc_engine", host=host) for s in SECONDS for host in HOSTS
    ]
    for _ in range(2):
        write_topic_file(
            tmp_path / "metric_history.parquet",
            make_arrow_table("metric_history", rows),
        )
    return str(tmp_path)


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}

    def parquet_spy(writer, path, original=DataFrameWriter.parquet, **options):
        plans[path] = get_physical_plan(writer._df)
        original(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def aggregates_before_first_shuffle(plan: str) -> bool:
    return "Aggregate" in plan.rpartition("Exchange")[2]


def test_partition_count_scales_with_archive_size(spark, data_dir, monkeypatch):
    min_partitions = 4 * spark.sparkContext.defaultParallelism
    total_bytes = sum(
        file.stat().st_size for file in Path(data_dir).glob("*/*.parquet")
    )
    for module in (session, placement):
        monkeypatch.setattr(module, "TASK_BYTES", total_bytes // min_partitions)
    history_df = tables.read_history_for_shuffle(spark, data_dir)
    assert history_df.rdd.getNumPartitions() >= min_partitions
    assert points(history_df).rdd.getNumPartitions() >= min_partitions
    assert points(history_df).count() == len(HOSTS) * len(SECONDS)
    assert tables.metric_history(spark, data_dir).rdd.getNumPartitions() <= 2


def test_exposition_backfill_compresses_output_losslessly(spark, data_dir, monkeypatch):
    def read_output_bytes(job: str) -> bytes:
        part_files = sorted(Path(data_dir, job, "exposition").glob("part-*"))
        return b"".join(part.read_bytes() for part in part_files)

    monkeypatch.setattr(queries, "work_folder", lambda *_: f"{data_dir}/packed")
    assert queries.backfill_exposition(spark, data_dir).count() == len(HOSTS) * len(
        SECONDS
    )
    export_exposition(tables.metric_history(spark, data_dir), f"{data_dir}/plain")
    assert len(read_output_bytes("packed")) < len(read_output_bytes("plain")) / 4
    assert gzip.decompress(read_output_bytes("packed")) == read_output_bytes("plain")


def test_catalog_deduplicates_without_map_side_aggregation(spark, data_dir):
    catalog_df = queries.series_catalog(spark, data_dir)
    assert not aggregates_before_first_shuffle(get_physical_plan(catalog_df))
    assert to_sorted_rows(catalog_df.select("host", "samples")) == [
        (host, len(SECONDS)) for host in HOSTS
    ]


def test_seed_and_merge_write_points_without_shuffle_after_aggregation(
    spark, data_dir, written
):
    rows = [
        {"payload": make_record_payload(7, "inc_engine", host=host)} for host in "aaz"
    ]
    write_topic_file(
        Path(data_dir, "metric_records.parquet"),
        make_arrow_table("metric_records", rows),
    )
    merged_df = merge_records_into_history(spark, data_dir)
    changed_df = merged_df.filter("merge_action != 'kept'").select(
        "host", "reading", "merge_action"
    )
    assert to_sorted_rows(changed_df) == [("a", 7, "replaced"), ("z", 7, "inserted")]
    assert merged_df.count() == len(HOSTS) * len(SECONDS) + 1
    seed_plan, merge_plan = (
        plan for path, plan in written.items() if "/points/" in path
    )
    for plan in (seed_plan, merge_plan):
        after_last_shuffle = plan.partition("Exchange")[0]
        assert "partial_max" in after_last_shuffle


def test_relabelling_deduplicates_without_map_side_aggregation(
    spark, data_dir, written
):
    rules = make_arrow_table(
        "proposed_farm_rules", [{"host_pattern": "a", "farm": "first"}]
    )
    write_topic_file(Path(data_dir, "proposed_farm_rules.parquet"), rules)
    farm_counts_df = (
        queries.relabel_history_farms(spark, data_dir).groupBy("farm").count()
    )
    (plan,) = written.values()
    assert not aggregates_before_first_shuffle(plan)
    assert to_sorted_rows(farm_counts_df) == [
        ("first", len(SECONDS)),
        ("other", 3 * len(SECONDS)),
    ]
