"""Assign hosts to farms using an ordered list of rules.

A rule matches a host that contains its pattern as a literal substring. The pattern ``default``
matches every host, while null and empty patterns match none. The matching rule with the lowest rank
takes precedence. A null or empty host matches nothing.

A rule list is compiled into one trie regex and a hash table mapping each pattern to its rule.
Tagging is therefore a projection whose cost barely grows with the list, for both batch and
streaming. If the list is too large to inline, batch input uses joins instead: rules are matched to
the distinct hosts, then joined back to the rows, salting on the first column to handle host skew.
"""

import json
import re
import zlib
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from gaugeworks.functions.clock import MINUTE, floor_time
from gaugeworks.model import FALLBACK_FARM
from gaugeworks.operators.joins import lookup_join, salted_join
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.session import checkpoint

CATCH_ALL = "default"
INLINE_RULE_LIMIT = 100_000
INLINE_FILE_LIMIT = 64

_RULE_SCHEMA = "struct<rule_rank: bigint, farm: string>"
_RULES_PER_BUCKET = 16


class FarmRules:
    """A table of ``rule_rank``, ``host_pattern`` and ``farm``, loaded once and used to tag rows."""

    def __init__(self, rules: DataFrame):
        rules = rules.select("rule_rank", "host_pattern", "farm")
        local_rules = _collect_if_small(rules)
        self._inline = None if local_rules is None else _first_match(local_rules)
        self._stored = checkpoint(rules) if local_rules is None else None

    def tag(self, df: DataFrame) -> DataFrame:
        """Set ``farm`` and ``rule_rank`` (null if unmatched) from the first rule matching ``host``."""
        if self._inline is not None:
            return _with_farm(df.withColumn("_winner", self._inline))
        if df.isStreaming:
            return _with_farm(
                df.withColumn("_winner", _first_match(self._stored.collect()))
            )
        return _with_farm(_join_first_matches(checkpoint(df), self._stored))


class DeployedRules:
    """Versioned rule lists, each effective from its ``deployed_at`` until the next deployment.

    Ties on deployment time are broken by the highest ``file_id``. An empty file is represented by
    one row with a null pattern and still supersedes the previous list.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules
        effective_from = unix_micros("deployed_at").alias("since")
        local_rules = _collect_if_small(
            rules.select(effective_from, "file_id", "rule_rank", "host_pattern", "farm")
        )
        can_inline = (
            local_rules is not None
            and len({rule.file_id for rule in local_rules}) <= INLINE_FILE_LIMIT
        )
        self._inline = _first_match_as_of_arrival(local_rules) if can_inline else None

    def tag(self, df: DataFrame) -> DataFrame:
        """Set ``file_id``, ``farm`` and ``rule_rank`` from the rules effective at ``arrived_at``."""
        if self._inline is None:
            with_file_id = self._with_file(checkpoint(df))
            return _with_farm(
                _join_first_matches(with_file_id, self._rules, ["file_id"])
            )
        with_rule = df.withColumn("_in_force", self._inline)
        return _with_farm(with_rule.select(*df.columns, "_in_force.*"))

    def _with_file(self, df: DataFrame) -> DataFrame:
        """Add ``file_id`` with an as-of join, forward-filling deployments over arrival times."""
        deployments = self._rules.select(
            col("deployed_at").alias("arrived_at"),
            struct("deployed_at", "file_id").alias("deployment"),
        )
        arrivals = df.select("arrived_at", lit(True).alias("is_arrival"))
        timeline = with_preceding_aggregates(
            deployments.unionByName(arrivals, allowMissingColumns=True).distinct(),
            [],
            ["arrived_at", "is_arrival"],
            floor_time("arrived_at", MINUTE),
            in_force=(F.max, col("deployment")),
        )
        effective_files = timeline.filter("is_arrival").select(
            "arrived_at", "in_force.file_id"
        )
        return lookup_join(df, effective_files, ["arrived_at"], df.columns[:1], "left")


def match_host_patterns(
    hosts: DataFrame, rules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join distinct hosts to each matching ``host_pattern`` and its first ``rule`` by rank.

    Instead of testing every rule against every host, this extracts each host's substrings of every
    pattern length and equi-joins on them, so the work doesn't grow with the number of rules.
    The ``scope`` columns are additional join keys that limit which hosts a rule applies to.
    """
    valid_rules = rules.filter(col("host_pattern") != "")
    first_rules = valid_rules.groupBy(*scope, "host_pattern").agg(
        F.min(struct("rule_rank", "farm")).alias("rule")
    )
    pattern_lengths = valid_rules.agg(collect_set(F.length("host_pattern"))).scalar()
    host = col("host")

    def extract_substrings(length: Column) -> Column:
        """Extract overlapping substrings via lookahead, never starting inside a surrogate pair."""
        return regexp_extract_all(
            host, concat(lit(r"(?=(\P{Cs}{"), length, lit("}))")), 1
        )

    candidate_patterns = array_union(
        flatten(transform("_lengths", extract_substrings)), lit([CATCH_ALL])
    )
    candidates = (
        hosts.filter(host != "")
        .withColumn("_lengths", pattern_lengths)
        .select(*hosts.columns, explode(candidate_patterns).alias("host_pattern"))
    )
    return salted_join(candidates, first_rules, [*scope, "host_pattern"], ["host"])


def _collect_if_small(rules: DataFrame) -> list[Row] | None:
    rows = rules.take(INLINE_RULE_LIMIT + 1)
    return rows if len(rows) <= INLINE_RULE_LIMIT else None


def _join_first_matches(
    df: DataFrame, rules: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    join_keys = [*scope, "host"]
    matches = match_host_patterns(df.select(join_keys).distinct(), rules, scope)
    first_matches = matches.groupBy(join_keys).agg(F.min("rule").alias("_winner"))
    return lookup_join(df, first_matches, join_keys, df.columns[:1], "left")


def _with_farm(df: DataFrame) -> DataFrame:
    farm = coalesce("_winner.farm", lit(FALLBACK_FARM))
    columns = {"farm": farm, "rule_rank": col("_winner.rule_rank")}
    return df.withColumns(columns).drop("_winner")


def _first_match(rules: list[Row]) -> Column:
    """Build an expression for the first rule, by rank, that matches ``host``.

    The regex finds only the longest pattern at each position, so each pattern maps to the
    highest-priority rule among its own and those of its prefixes.
    """
    first_rules = {}
    for rule in sorted((r for r in rules if r.host_pattern), key=lambda r: r.rule_rank):
        first_rules.setdefault(
            "" if rule.host_pattern == CATCH_ALL else rule.host_pattern, rule
        )
    buckets = [{} for _ in range(len(first_rules) // _RULES_PER_BUCKET + 1)]
    for pattern in first_rules:
        prefixes = (pattern[:length] for length in range(len(pattern) + 1))
        best_rule = min(
            (first_rules[p] for p in prefixes if p in first_rules),
            key=lambda r: r.rule_rank,
        )
        bucket = buckets[zlib.crc32(pattern.encode()) % len(buckets)]
        bucket[pattern] = {"rule_rank": best_rule.rule_rank, "farm": best_rule.farm}
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {_RULE_SCHEMA}>>"
    )

    def lookup_rule(pattern: Column) -> Column:
        bucket_index = (crc32(pattern.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(hash_table, bucket_index), pattern)

    trie_regex = _build_trie_regex(sorted(filter(None, first_rules))) or "(?!)"
    matches = regexp_extract_all("host", lit(f"(?=({trie_regex}))"), 1)
    matched_rule = coalesce(
        array_min(transform(matches, lookup_rule)), lookup_rule(lit(""))
    )
    return when(col("host") != "", matched_rule)


def _build_trie_regex(literals: list[str]) -> str:
    """Build a trie regex that finds the longest match among sorted literal strings."""
    branches = []
    for _, group in groupby(filter(None, literals), key=lambda text: text[0]):
        group_literals = list(group)
        prefix = commonprefix(group_literals)
        escaped = re.sub(
            "[^A-Za-z0-9]", lambda match: rf"\x{{{ord(match[0]):x}}}", prefix
        )
        branches.append(
            escaped
            + _build_trie_regex([text[len(prefix) :] for text in group_literals])
        )
    return f"(?:{'|'.join(branches)}){'' if literals[0] else '?'}" if branches else ""


def _first_match_as_of_arrival(rules: list[Row]) -> Column:
    """Return the rule file effective at ``arrived_at`` and its first matching rule."""
    deployments_desc = sorted(
        {(rule.since, rule.file_id) for rule in rules}, reverse=True
    )
    branches = [
        when(
            unix_micros("arrived_at") >= effective_from,
            struct(
                lit(file_id).cast("long").alias("file_id"),
                _first_match([rule for rule in rules if rule.file_id == file_id]).alias(
                    "_winner"
                ),
            ),
        )
        for effective_from, file_id in deployments_desc
    ]
    return coalesce(
        *branches, lit(None).cast(f"struct<file_id: bigint, _winner: {_RULE_SCHEMA}>")
    )
