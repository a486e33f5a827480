"""Tests that pathological lines cannot stall a Spark task. All malformed lines are synthetic."""

import random
import re
import time
from dataclasses import replace

from gaugeworks.operators.conversion import convert_messages
from gaugeworks.operators.line_classes import BUILT_IN_CLASSES
from tests.builders import BODIES, envelope, make_df, make_status_line

FILLERS = [
    "]",
    "] ",
    "7",
    " ",
    "port",
    "port ",
    "|Node:",
    "]|Enabled:",
    "][",
    "a:",
    "'|",
    "-",
]


def messages(spark, lines):
    return make_df(
        spark, "raw_messages", [{"payload": envelope(line)} for line in lines]
    )


def test_megabyte_lines_of_every_class_parse_within_time_limit(spark):
    bodies = [filler * (2**20 // len(filler)) for filler in FILLERS]
    lines = [
        make_status_line(line_class.tag, body)
        for body in bodies
        for line_class in BUILT_IN_CLASSES
    ]
    lines.append(
        make_status_line("STOPWATCH", BODIES[4][1].replace("7.5 msec", "7" * 2**20))
    )
    start_time = time.monotonic()
    outcomes = (
        convert_messages(messages(spark, lines).repartition(8))
        .select("outcome")
        .collect()
    )
    assert len(outcomes) == len(lines) and time.monotonic() - start_time < len(lines)


def test_backtracking_guards_do_not_change_results(spark):
    def remove_guards(line_class):
        head = re.sub(r"\(\(\?>.*\|\.\)\*\?\)", "(.*?)", line_class.head)
        block = line_class.block and line_class.block.replace(
            "*+.[0-9]*+|[0-9]++", "*.[0-9]*"
        )
        return replace(line_class, head=head, block=block, dead_end=None)

    rng, lines = random.Random(5), []
    for tag, body in [BODIES[i] for i in (4, 7, 8, 9, 10, 14)] * 700:
        text = re.sub(
            r"\| (?=Node|Enabled)", rng.choice(["|", "| "]), f"t] {body} {body}"
        )
        for _ in range(rng.randint(1, 4)):
            insert_at = rng.choice([rng.randrange(12), rng.randrange(len(text))])
            noise = rng.choices([*FILLERS, "\n", "|", ":", "word"], k=rng.randint(1, 5))
            text = text[:insert_at] + "".join(noise) + text[insert_at:]
        lines.append(f"[{tag}] [{text}")
    actual, expected = (
        convert_messages(messages(spark, lines), classes)
        .drop("payload", "arrived_at")
        .toArrow()
        for classes in (BUILT_IN_CLASSES, list(map(remove_guards, BUILT_IN_CLASSES)))
    )
    assert actual.to_pylist() == expected.to_pylist()
    assert set(actual["outcome"].to_pylist()) == {
        "ok",
        "no_match",
        "no_records",
        "parse_error",
    }


def test_json_exceeding_parser_limits_is_marked_invalid_not_dropped(spark):
    prefix = envelope(make_status_line(*BODIES[1]))[:-1] + b', "ignored": '
    values = [b"1" * 900, b"1" * 1100, b"[" * 1100 + b"]" * 1100]
    messages_df = make_df(
        spark, "raw_messages", [{"payload": prefix + value + b"}"} for value in values]
    )
    outcomes = [
        row.outcome
        for row in convert_messages(messages_df).sort("message_id").collect()
    ]
    assert outcomes == ["ok", "invalid_json", "invalid_json"]
