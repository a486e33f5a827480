"""Tests comparing the skew-safe operators with brute-force results on data with a hot key."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, unix_seconds, when

from gaugeworks.operators.components import connected_components
from gaugeworks.operators.ordered import with_lookback, with_preceding_aggregates
from gaugeworks.operators.quantiles import (
    compute_order_statistics,
    percentile_position,
    value_counts,
)
from gaugeworks.operators.runs import find_runs
from gaugeworks.operators.smoothing import smooth_exponentially
from gaugeworks.session import setting
from tests.builders import after_noon, make_df, sample


@pytest.fixture(scope="module")
def series() -> dict:
    """Return time-ordered (second, reading) pairs per host, with dense, sparse and empty hours."""
    rng = random.Random(5)

    def make_readings(count: int, span_seconds: int) -> list[tuple[int, float]]:
        times = sorted(rng.sample(range(span_seconds), count))
        return [
            (t, rng.choice([0.0, 0.1, 0.1, -4.0, 1e12, rng.random()])) for t in times
        ]

    return {
        "hot": make_readings(3000, 40_000),
        None: make_readings(40, 400_000),
        "": make_readings(1, 10),
        "crowded": [(n, 1e9 + n * 37 % 101) for n in range(300)],
        "flat": [(900 * n, 0.1) for n in range(30)],
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        sample(t, r, "f", host=host) for host, pairs in series.items() for t, r in pairs
    ]
    seconds = unix_seconds("event_ts") - int(after_noon(0).timestamp())
    return (
        make_df(spark, "metric_history", rows)
        .withColumn("second", seconds)
        .repartition(5)
    )


def collect_by_host_and_time(df, *columns) -> dict:
    return {
        (row.host, row.second): tuple(row[c] for c in columns) for row in df.collect()
    }


@pytest.mark.parametrize("reach", [1, 5])
def test_lookback_crosses_slice_boundaries(points, series, reach):
    def build_lag_columns(window):
        return {"oldest": lag("second", reach).over(window)}

    result_df = with_lookback(
        points,
        ["host"],
        ["second"],
        floor(col("second") / 60),
        reach,
        build_lag_columns,
    )
    assert collect_by_host_and_time(result_df, "oldest") == {
        (host, later): (earlier,)
        for host, pairs in series.items()
        for (earlier, _), (later, _) in zip(pairs, pairs[reach:])
    }


def test_preceding_aggregates_cover_all_earlier_rows(points, series):
    result_df = with_preceding_aggregates(
        points,
        ["host"],
        ["second"],
        floor(col("second") / 500),
        before=(F.sum, lit(1)),
        lowest=(F.min, col("reading")),
    )
    assert collect_by_host_and_time(result_df, "before", "lowest") == {
        (host, second): (
            index or None,
            min((r for _, r in pairs[:index]), default=None),
        )
        for host, pairs in series.items()
        for index, (second, _) in enumerate(pairs)
    }


def test_order_statistics_are_exact(points, series):
    percentiles = (1, 50, 71, 99, 100)
    positions = {
        f"p{percentile}": percentile_position(percentile) for percentile in percentiles
    }
    counts_df = value_counts(points, ["host"], col("reading"))
    expected = set()
    for host, pairs in series.items():
        sorted_readings = sorted(reading for _, reading in pairs)
        values = [
            sorted_readings[math.ceil(percentile * len(pairs) / 100) - 1]
            for percentile in percentiles
        ]
        expected.add((host, len(pairs), *values))
    assert (
        set(compute_order_statistics(counts_df, ["host"], **positions).collect())
        == expected
    )


def test_runs_are_merged_across_hour_boundaries(points, series):
    columns = ["host", "state", "points", "opening_times", "previous_ts", "next_ts"]
    result_df = find_runs(points, ["host"], when(col("reading") > 0, "up")).select(
        columns
    )
    expected = []
    for host, pairs in series.items():
        groups = itertools.groupby(pairs, lambda pair: "up" if pair[1] > 0 else None)
        runs = [
            (None, [None]),
            *((s, [after_noon(t) for t, _ in g]) for s, g in groups),
            (None, [None]),
        ]
        for previous_run, (state, times), next_run in zip(runs, runs[1:], runs[2:]):
            values = (
                host,
                state,
                len(times),
                times[:3],
                previous_run[1][-1],
                next_run[1][0],
            )
            expected.append(dict(zip(columns, values)))

    def sort_key(run):
        return str(run["host"]), run["opening_times"]

    assert sorted(result_df.toArrow().to_pylist(), key=sort_key) == sorted(
        expected, key=sort_key
    )


@pytest.mark.parametrize("weight", [0.25, 0.001])
def test_smoothing_matches_recurrence_across_hours_and_batches(
    spark, points, series, weight
):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        rows = smooth_exponentially(points, ["host"], weight).sort("event_ts").collect()
    for host, pairs in series.items():
        readings = [reading for _, reading in pairs]
        expected = itertools.accumulate(
            readings, lambda acc, x: weight * x + (1 - weight) * acc
        )
        smoothed = [row.smoothed for row in rows if row.host == host]
        assert smoothed == pytest.approx(list(expected), rel=1e-10)
    assert {row.smoothed for row in rows if row.host == "flat"} == {0.1}


def test_connected_components_handle_long_chains_and_separate_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [(None, max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [("star", 99, n) for n in range(10, 40)] + [("star", 5, 4)] * 2
    edges_df = spark.createDataFrame(edges, "graph string, node int, parent int")
    result_df = connected_components(edges_df, ["graph"]).sort("graph", "node")
    assert result_df.collect() == [
        *((None, node, 0) for node in range(1, 60)),
        ("star", 5, 4),
        *(("star", node, 10) for node in [*range(11, 40), 99]),
    ]
