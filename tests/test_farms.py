"""Tests for farm rule matching, rule file parsing and join strategies. Malformed files are synthetic."""

import logging
import random

import pytest

from gaugeworks.operators import farms, joins
from gaugeworks.operators.conversion import extract_gauges
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.line_classes import get_built_in_class
from gaugeworks.sources import tables
from gaugeworks.sources.rule_files import parse_rule_file, parse_rule_files, read_rules
from gaugeworks.sources.topics import read_stream
from tests.builders import (
    make_arrow_table,
    write_topic_file,
    envelope,
    make_df,
    make_status_line,
    make_rules_df,
)


def find_first_matching_rule(host, rules):
    for rank, (pattern, farm) in enumerate(rules, start=1):
        if host and pattern and (pattern == "default" or pattern in host):
            return ("other" if farm is None else farm, rank)
    return ("other", None)


@pytest.mark.parametrize("method", ["expression", "broadcast", "salted"])
@pytest.mark.parametrize("catch_all", [False, True])
def test_every_method_finds_first_matching_rule(spark, monkeypatch, method, catch_all):
    if method != "expression":
        monkeypatch.setattr(farms, "INLINE_RULE_LIMIT", 0)
    if method == "salted":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(3)

    def random_string(max_length):
        return "".join(rng.choices("abA%?.'\\\n😀", k=rng.randrange(max_length + 1)))

    rules = [
        (
            random_string(2) + random_string(2) + "a",
            rng.choice([random_string(2), None]),
        )
        for _ in range(40)
    ]
    rules[5:5] = [("", "empty"), (None, "none"), ("${x}", "${y}")]
    if catch_all:
        rules.insert(30, ("default", "rest"))
    hosts = [None, "", "default", "${x}", *(random_string(9) for _ in range(300))]
    hosts_df = make_df(spark, "metric_history", [{"host": host} for host in hosts])
    tagged_df = (
        FarmRules(make_rules_df(spark, *rules).sort("farm"))
        .tag(hosts_df)
        .sort("sample_id")
    )
    assert tagged_df.select("farm", "rule_rank").collect() == [
        find_first_matching_rule(h, rules) for h in hosts
    ]


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (None, "missing"),
        ("farm_rules: [", "invalid"),
        ("a: 1\n---\nb: 2", "invalid"),
        ("when: 2025-13-45", "invalid"),
        (b"\xff\xff", "invalid"),
        ("", "no_rules"),
        ("- farm_rules", "no_rules"),
        ("Farm_Rules: [{pattern: a}]", "no_rules"),
        ("farm_rules: []", "no_rules"),
        ("farm_rules: [{pattern: a}, b]", "no_rules"),
        ("farm_rules: [{pattern: 7, farm: a}]", "no_rules"),
    ],
)
def test_missing_invalid_or_empty_files_yield_no_rules(text, status):
    assert parse_rule_file(text) == (status, [])


def test_parse_rule_files_returns_one_row_per_rule(spark):
    yaml_texts = [
        "# note\r\nfarm_rules:\r\n  - {farm: 'f', pattern: \"p\", note: 1}\r\n  - {}\r\n",
        'farm_rules:\n- pattern: "\\ud83d\\ude00"\n  farm: ""\n',
        "farm_rules: [",
        None,
    ]
    files_df = make_df(
        spark, "farm_rule_files", [{"yaml_text": text} for text in yaml_texts]
    )
    assert parse_rule_files(files_df.drop("deployed_at")).sort(
        "file_id", "rule_rank"
    ).collect() == [
        (1, "loaded", 1, "p", "f"),
        (1, "loaded", 2, "", "other"),
        (2, "loaded", 1, "😀", ""),
        (3, "invalid", None, None, None),
        (4, "missing", None, None, None),
    ]


def test_example_rule_file_loads(spark, pytestconfig):
    rules_df = read_rules(
        spark, str(pytestconfig.rootpath / "config" / "farm_rules.example.yaml")
    )
    hosts_df = make_df(
        spark, "metric_history", [{"host": "north-core10-r1"}, {"host": "elsewhere"}]
    )
    tagged_df = FarmRules(rules_df).tag(hosts_df).sort("sample_id")
    assert [row.farm for row in tagged_df.collect()] == ["north-bulk", "unassigned"]


def test_missing_rule_file_warns_and_uses_fallback_farm(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        rules = FarmRules(read_rules(spark, str(tmp_path / "rules.yaml")))
    assert "rule file missing" in caplog.text
    assert (
        rules.tag(make_df(spark, "metric_history", [{"host": "h"}])).first().farm
        == "other"
    )


@pytest.mark.parametrize(
    ("count", "limit"), [(250, 10**5), (251, 10**5), (1912, 10**5), (300, 9)]
)
def test_stream_tagging_supports_any_rule_count(
    spark, tmp_path, monkeypatch, count, limit
):
    monkeypatch.setattr(farms, "INLINE_RULE_LIMIT", limit)
    rules = FarmRules(
        make_rules_df(spark, *((f"-r{n}-", f"farm{n}") for n in range(count)))
    )
    hosts = ["a-r7-b", f"a-r{count - 1}-r249-", "a-r7"]
    messages = [
        {"payload": envelope(make_status_line("CLUSTER", "Term: 1"), host)}
        for host in hosts
    ]
    write_topic_file(tmp_path / "source", make_arrow_table("raw_messages", messages))
    stream_df = read_stream(spark, str(tmp_path / "source"), tables.RAW_MESSAGES_SCHEMA)
    writer = extract_gauges(
        stream_df, rules, [get_built_in_class("CLUSTER")]
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/position"
    ).awaitTermination()
    tagged_rows = spark.read.parquet(f"{tmp_path}/out").sort("message_id").collect()
    assert [row.farm for row in tagged_rows] == ["farm7", "farm249", "other"]


def test_large_rule_list_uses_one_json_parse_and_no_join(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    rules = FarmRules(tables.proposed_farm_rules(spark, data_dir))
    extract_gauges(tables.read_table(spark, data_dir, "raw_messages"), rules).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
