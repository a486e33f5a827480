"""Test licence detection on known notices and against a brute-force Dice similarity search."""

import random
from itertools import combinations, pairwise

import pytest

from gaugeworks.llm.license_templates import default_templates, read_templates
from gaugeworks.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)

SCANNER = LicenseScanner(default_templates())


@pytest.mark.parametrize(
    "notice, expected",
    [
        ("Released under the MIT License.", ["MIT"]),
        ("// distributed under the terms of the\n// MIT licence", ["MIT"]),
        ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.", ["Apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("Licensed under GPLv2", ["GPL-2.0"]),
        ("Licensed under the GNU General Public License.", ["GPL"]),
        ("Licensed under the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Available under a Creative Commons Attribution 4.0 license", ["CC-BY-4.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        (
            "All rights reserved. Licensed under the ISC License",
            ["ISC", "LicenseRef-Proprietary"],
        ),
        ("She was licensed under the new law, and all rights were hers.", []),
    ],
)
def test_detects_notices_embedded_in_text(notice, expected):
    assert [
        m.license
        for m in SCANNER.scan(f"{make_clean_text(1)} so {notice} {make_clean_text(2)}")
    ] == expected


def test_templates_match_themselves_and_long_templates_tolerate_edits():
    for name, text in default_templates():
        words = text.split()
        edited = " ".join(
            "other" if n % 40 == 39 else word for n, word in enumerate(words)
        )
        assert SCANNER.scan(text)[0][:2] == (name, 1.0)
        assert (
            len(words) < 60
            or SCANNER.scan(f"{make_clean_text(1)}\n{edited}")[0].license == name
        )


def test_pruning_has_no_false_negatives():
    rng, num_matched = random.Random(1), 0
    for _ in range(300):
        template = rng.sample("bcdefghijklm", rng.randint(2, 9))
        words = [
            w for word in template for w in rng.choice([[word]] * 6 + [[], [word, "x"]])
        ]
        words = [*rng.sample("bcdxyz", 3), *words, *rng.sample("bcdxyz", 3)]
        target = set(pairwise(template))
        passages = [
            set(pairwise(words[a:b])) for a, b in combinations(range(len(words) + 1), 2)
        ]
        max_dice = max(
            2 * len(bigrams & target) / (len(bigrams) + len(target))
            for bigrams in passages
        )
        matches = LicenseScanner([("own", " ".join(template))], 0.7).scan(
            " ".join(words)
        )
        assert bool(matches) == (max_dice >= 0.7)
        for match in matches:
            bigrams = set(pairwise(" ".join(words)[match.start : match.end].split()))
            assert match.dice == 2 * len(bigrams & target) / (
                len(bigrams) + len(target)
            )
        num_matched += bool(matches)
    assert 50 < num_matched < 250


def test_returns_one_result_per_input_row(spark):
    rows = [
        *make_edge_case_rows(),
        (50, make_clean_text(1, 50_000) + " Released under the MIT License."),
    ]
    result_df = scan_licenses(table(spark, rows)).drop("matches")
    expected = [(doc_id, None, None, 0) for doc_id, _ in make_edge_case_rows()] + [
        (50, "MIT", 1.0, 1)
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert scan_licenses(table(spark, [])).collect() == []


def test_loads_custom_templates_and_breaks_ties_by_name(spark, tmp_path):
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text("Do what you like with it")
    (tmp_path / "Empty.txt").touch()
    docs = table(spark, [(1, "Please do what you like with it!")])
    (row,) = scan_licenses(docs, read_templates(str(tmp_path))).collect()
    assert row.matches == [("First", 1.0, 7, 31)]
