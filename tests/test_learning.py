"""Tests for ML models and estimates, validated against brute-force results or held-out data."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, count

from gaugeworks.analytics.trends import estimate_latency_quantiles
from gaugeworks.learning.classifiers import predict_message_classes, suggest_farms
from gaugeworks.learning.regression import forecast_connection_counts
from gaugeworks.learning.repeats import fold_repeats
from gaugeworks.learning.templates import mine_line_templates
from gaugeworks.learning.workloads import open_centroids_table, cluster_host_workloads
from gaugeworks.model import SERIES
from gaugeworks.operators.conversion import convert_messages, filter_unparsed_lines
from gaugeworks.operators.joins import null_safe_join
from gaugeworks.operators.points import points
from gaugeworks.sources import tables
from tests.builders import (
    BODIES,
    after_noon,
    envelope,
    make_df,
    make_status_line,
    sample,
)
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def large_history(spark, data_root):
    return tables.metric_history(spark, str(data_root / "sf0.1"))


def make_rate_sample(step: int, reading: float, host: str | None, **labels) -> dict:
    return sample(
        300 * step, reading, "coverage", interval_label="info_1m", host=host, **labels
    )


def convert_lines(spark, lines):
    return convert_messages(
        make_df(spark, "raw_messages", [{"payload": envelope(line)} for line in lines])
    )


def accuracy(rows, prediction_col: str, label_col: str) -> float:
    return sum(row[prediction_col] == row[label_col] for row in rows) / len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_workload_clustering_is_near_optimal(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    features = rng.uniform(0, 6, (9, 3)) * (rng.random((9, 3)) < [1, 0.7, 0.7])
    rows = [
        make_rate_sample(0, math.expm1(value), f"h{host}", metric=f"m{metric}")
        for (host, metric), value in np.ndenumerate(features)
        if value
    ]
    rows += [
        make_rate_sample(0, 5.0, None, metric="m0"),
        make_rate_sample(1, -1.0, "h0", metric="m0"),
        make_rate_sample(0, 5.0, "h1"),
    ]
    history_df = make_df(spark, "metric_history", rows)
    centroids = open_centroids_table(spark, str(tmp_path))
    actual = cluster_host_workloads(history_df, centroids).sort("host").collect()

    def centroid_distances(assignments):
        means = np.array(
            [features[assignments == cluster].mean(axis=0) for cluster in assignments]
        )
        return np.linalg.norm(features - means, axis=1)

    assignments = np.array([row.cluster_no for row in actual])
    candidates = (
        np.array((0, *rest)) for rest in itertools.product(range(2), *[range(4)] * 7)
    )
    assert [row.metrics_seen for row in actual] == list((features > 0).sum(axis=1))
    assert [row.distance for row in actual] == pytest.approx(
        centroid_distances(assignments), abs=1e-9
    )
    assert (centroid_distances(assignments) ** 2).sum() <= 1.1 * min(
        (centroid_distances(c) ** 2).sum() for c in candidates
    )
    for cluster, metric, centroid in centroids.read().collect():
        assert centroid == pytest.approx(
            features[assignments == cluster, int(metric[1])].mean()
        )
    rerun_df = cluster_host_workloads(history_df.repartition(3), centroids).sort("host")
    assert [row.cluster_no for row in rerun_df.collect()] == list(assignments)


def test_identical_hosts_share_a_workload_cluster(spark, tmp_path):
    rows = [
        make_rate_sample(0, 0.1 + 7 * (host % 2), f"h{host}", metric="m")
        for host in range(6)
    ]
    history_df = make_df(spark, "metric_history", rows)
    centroids = open_centroids_table(spark, str(tmp_path))
    actual = cluster_host_workloads(history_df, centroids).collect()
    assert len({(row.cluster_no, int(row.host[1]) % 2) for row in actual}) == 2
    assert [row.distance for row in actual] == pytest.approx([0] * 6, abs=1e-12)


def test_forecasts_outperform_naive_baseline(large_history):
    counts_df = points(large_history.filter("family = 'dpctl_ct_stats'"))
    series_stats_df = counts_df.groupBy(*SERIES).agg(
        avg("reading").alias("scale"), count("*").alias("n")
    )
    forecasts_df = null_safe_join(
        forecast_connection_counts(large_history), series_stats_df, SERIES
    )
    error_exprs = [
        f"sum(abs({name} - actual) / (1 + scale))" for name in ("predicted", "naive")
    ]
    model_error, naive_error, row_count = forecasts_df.selectExpr(
        *error_exprs, "count(*)"
    ).first()
    assert row_count == 3 * series_stats_df.filter("n >= 15").count()
    assert model_error < 0.95 * naive_error


def test_held_out_readings_do_not_leak_into_forecasts(spark):
    def run_forecast(held_out_value: float):
        rng, rows = random.Random(1), []
        for host, size in [(None, 40), ("just-enough", 15), ("short", 14)]:
            readings = [rng.uniform(-5, 50) for _ in range(size - 3)] + [
                held_out_value
            ] * 3
            for step, reading in enumerate(readings):
                rows.append(sample(900 * step, reading, "dpctl_ct_stats", host=host))
        result_df = forecast_connection_counts(make_df(spark, "metric_history", rows))
        assert result_df.select("actual").distinct().collect() == [(held_out_value,)]
        return result_df.select("host", "event_ts", "naive", "predicted")

    forecasts_df = run_forecast(0.0)
    assert_same_rows(forecasts_df, run_forecast(1e9))
    assert [host for host, *_ in to_sorted_rows(forecasts_df)] == [
        "just-enough"
    ] * 3 + [None] * 3
    assert all(
        0 <= predicted < math.inf for *_, predicted in to_sorted_rows(forecasts_df)
    )


def test_constant_series_is_forecast_exactly(spark):
    rows = [sample(300 * step, 41.0, "dpctl_ct_stats") for step in range(20)]
    forecasts_df = forecast_connection_counts(make_df(spark, "metric_history", rows))
    assert [row.predicted for row in forecasts_df.collect()] == [41.0] * 3


def test_farms_are_predicted_from_host_names(large_history):
    hosts = sorted(suggest_farms(large_history).collect())
    labelled_rows = [row for row in hosts if row.known_farm not in (None, "other")]
    test_rows = [row for row in hosts if row.host_role == "test"]
    assert test_rows == labelled_rows[4::5]
    assert accuracy(test_rows, "suggested_farm", "known_farm") >= 0.8
    assert all(0 <= row.confidence <= 1 for row in hosts)


def test_farm_suggestions_ignore_case_separators_and_test_labels(spark):
    farms = {
        f"{site}-edge-r{rack}": site for site in ("east", "west") for rack in range(5)
    }
    farms |= {
        "east-edge-r4": "held-out",
        "WEST_EDGE_r9": "other",
        "試": None,
        "": "x",
        None: "x",
    }
    rows = [
        {"host": "試", "farm": "old"},
        *({"host": h, "farm": f} for h, f in farms.items()),
    ]
    by_host = {
        row.host: row
        for row in suggest_farms(make_df(spark, "metric_history", rows)).collect()
    }
    assert len(by_host) == 12
    assert by_host["east-edge-r4"][2:4] == ("test", "east")
    assert by_host["WEST_EDGE_r9"][2:4] == ("unlabelled", "west")
    assert by_host["試"].known_farm is None and by_host["試"].suggested_farm in (
        "east",
        "west",
    )
    single_host_df = suggest_farms(make_df(spark, "metric_history", [{"host": "h"}]))
    assert single_host_df.collect() == [("h", None, "unlabelled", None, None)]


def test_message_classes_are_predicted_from_bodies(spark, data_root):
    messages_df = tables.raw_messages(spark, str(data_root / "sf0.01"))
    rows = predict_message_classes(convert_messages(messages_df)).collect()
    test_rows = [row for row in rows if row.message_role == "test"]
    assert len(test_rows) >= 500
    assert accuracy(test_rows, "predicted_class", "message_class") >= 0.99
    lowercase_tag_rows = [
        row for row in rows if row.message_class in ("coverage", "memory", "fdb_stats")
    ]
    assert {
        row.predicted_class.lower() == row.message_class for row in lowercase_tag_rows
    } == {True}
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    ("known", "guess"), [([], None), ([make_status_line(*BODIES[1])], "CLUSTER")]
)
def test_class_prediction_with_little_or_no_training_data(spark, known, guess):
    rows = predict_message_classes(
        convert_lines(spark, [*known, "", "[x] y"])
    ).collect()
    assert [row.predicted_class for row in rows] == [guess] * (len(known) + 2)


def test_fold_repeats_matches_brute_force_for_any_block_length():
    rng = random.Random(2)
    for _ in range(1500):
        alphabet = "abc"[: rng.randint(2, 3)]
        parts = [rng.choices(alphabet, k=rng.randint(1, 12)) for _ in range(4)]
        text = " ".join(word for part in parts for word in part * rng.randint(1, 3))
        expected = re.sub(r"((?: [^ ]+){2,}?)(?:\1)+", r"<repeat>\1</repeat>", text)
        assert fold_repeats(text) == expected
    block = "".join(f" w{i}" for i in range(20_000))
    assert fold_repeats("tag" + block * 3) == f"tag<repeat>{block}</repeat>"


def test_template_mining_detects_variable_tokens(spark):
    lines = [
        make_status_line("BOND", f"leg {leg}  carries {n}.5 kbit")
        for n, leg in enumerate("abcda")
    ]
    lines += [
        make_status_line("BOND", "link is up"),
        make_status_line("BOND", "link is down"),
        make_status_line(*BODIES[0]),
    ]
    templates_df = mine_line_templates(convert_lines(spark, lines))
    assert to_sorted_rows(templates_df.select("template", "fields", "messages")) == [
        ("[BOND] [<time>] leg <word> carries <number> kbit", 3, 5),
        ("[BOND] [<time>] link is down", 1, 1),
        ("[BOND] [<time>] link is up", 1, 1),
    ]


def test_template_mining_collapses_repeated_blocks(spark):
    bodies = [
        " ".join(f"| queue {name}: 1 deep" for name in names)
        for names in ("ab", "cdefg")
    ]
    templates_df = mine_line_templates(
        convert_lines(spark, [make_status_line("QUEUES", body) for body in bodies])
    )
    assert to_sorted_rows(templates_df.select("template", "messages")) == [
        ("[QUEUES] [<time>]<repeat> | queue <word> <number> deep</repeat>", 2)
    ]


def test_mined_patterns_cover_all_unparsed_lines(spark, odd_dir):
    messages_df = convert_messages(tables.raw_messages(spark, str(odd_dir)))
    lines = [row.message for row in filter_unparsed_lines(messages_df).collect()]
    templates = mine_line_templates(messages_df).collect()
    patterns = [re.compile(row.pattern) for row in templates]
    assert sum(row.messages for row in templates) == len(lines)
    assert [pattern.groups for pattern in patterns] == [row.fields for row in templates]
    assert all(any(pattern.fullmatch(line) for pattern in patterns) for line in lines)


def test_latency_quantiles_are_within_rank_error(spark):
    latencies = np.random.default_rng(6).lognormal(size=30_000)
    readings = [*latencies.tolist(), None, math.inf]
    rows = [
        sample(0, reading, "stopwatch", info="short_term_average")
        for reading in readings
    ]
    history_df = make_df(spark, "metric_history", rows)
    (actual,) = estimate_latency_quantiles(
        history_df.union(history_df.limit(9000))
    ).collect()
    assert actual.samples == len(latencies)
    for quantile, estimate in [
        (0.5, actual.p50),
        (0.95, actual.p95),
        (0.99, actual.p99),
    ]:
        assert np.mean(latencies <= estimate) == pytest.approx(quantile, abs=0.002)
