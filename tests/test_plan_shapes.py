"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import re

import pytest
from pyspark.sql.functions import col, when

from gaugeworks.operators.ordered import is_hot_key
from gaugeworks.plans import catalogue
from gaugeworks.sources import tables

QUERIES = catalogue()


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    """Return a function that explains a query with small-input repartitioning disabled."""
    monkeypatch.setattr(tables, "SPREAD_BELOW_BYTES_PER_CORE", 0)

    def explain(name: str, run: bool = False) -> str:
        result_df = QUERIES[name](spark, str(data_root / "sf0.001"))
        if run:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["register_custom_class", "decode_metric_records"])
def test_json_is_parsed_once_in_jvm_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["latest_gauges", "unparsed_line_shapes", "service_error_rates"]
)
def test_filters_do_not_reparse_json(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_label_filters_are_pushed_down(plan_of):
    pushed_filters, *_ = re.findall("PushedFilters: .*", plan_of("busiest_ports"))
    assert "EqualTo(family,ofctl_dump_ports)" in pushed_filters
    assert "In(metric, [rx_bytes,tx_bytes])" in pushed_filters


def test_memory_growth_pushes_family_filter_to_every_scan(plan_of):
    scans = re.findall("PushedFilters: .*|ReadSchema", plan_of("memory_growth"))
    assert sum("EqualTo(family,memory)" in scan for scan in scans) == scans.count(
        "ReadSchema"
    )


def test_unused_columns_are_pruned(plan_of):
    read_schemas = set(
        re.findall("ReadSchema: struct<(.*)>", plan_of("reporting_gaps"))
    )
    assert read_schemas == {"arrived_at:timestamp,host:string", "arrived_at:timestamp"}


@pytest.mark.parametrize("name", ["counter_rates", "smoothed_series", "delivery_delay"])
def test_branches_share_one_scan(plan_of, name):
    final_plan = plan_of(name, run=True).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_coverage_counters"))


def test_resampling_finds_last_values_without_sorting(plan_of):
    assert "Sort" not in plan_of("resample_series")


def test_key_with_a_third_of_rows_is_a_hot_key(spark):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    assert df.filter(is_hot_key(df, ["key"])).filter("key IS NULL").count() == 10_000
