"""Audits of farm rules against real traffic, and the history of host-to-farm assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from gaugeworks.functions.numbers import sum_where
from gaugeworks.operators.farms import FarmRules, match_host_patterns
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.runs import find_runs
from gaugeworks.session import checkpoint


def compute_rule_change_impact(
    envelopes: DataFrame, current_rules: FarmRules, proposed_rules: FarmRules
) -> DataFrame:
    """Return each host's farm under the current and proposed rules, with its message count."""
    current_farms = current_rules.tag(
        checkpoint(_count_messages_by_host(envelopes))
    ).withColumnRenamed("farm", "current_farm")
    return proposed_rules.tag(current_farms).select(
        "host",
        "current_farm",
        col("farm").alias("proposed_farm"),
        col("rule_rank").alias("proposed_rank"),
        (col("farm") != col("current_farm")).alias("moves"),
        "messages",
    )


def audit_rule_usage(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the hosts each rule matches and those it wins as the first match, and add a verdict.

    The verdict is ``unused`` (no matches), ``hidden`` (fully shadowed by earlier rules),
    ``partly_hidden`` or ``used``.
    """
    rank = col("rule.rule_rank")
    pattern_usage = (
        match_host_patterns(_count_messages_by_host(envelopes), rules)
        .withColumn("wins", rank == F.min(rank).over(Window.partitionBy("host")))
        .groupBy("host_pattern", rank.alias("first_rank"))
        .agg(
            count("*").alias("matched_hosts"),
            count_if("wins").alias("won_hosts"),
            sum_where(col("wins"), "messages").alias("won_messages"),
        )
    )
    # Rules with duplicate patterns match the same hosts, but the first one shadows the rest.
    is_first = col("rule_rank") == col("first_rank")
    rule_usage = salted_join(
        rules, pattern_usage, ["host_pattern"], ["rule_rank"], "left"
    ).select(
        "rule_rank",
        "host_pattern",
        "farm",
        zeroifnull("matched_hosts").alias("matched_hosts"),
        when(is_first, col("won_hosts")).otherwise(0).alias("won_hosts"),
        when(is_first, col("won_messages")).otherwise(0).alias("won_messages"),
    )
    verdict = (
        when(col("matched_hosts") == 0, "unused")
        .when(col("won_hosts") == 0, "hidden")
        .when(col("won_hosts") < col("matched_hosts"), "partly_hidden")
        .otherwise("used")
    )
    return rule_usage.withColumn("verdict", verdict)


def build_host_farm_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each host's farm; the current row has a null ``valid_to``.

    Conflicts between samples with the same timestamp are resolved by the highest ``sample_id``.
    """
    observations = (
        history.dropna(subset=["host", "event_ts"])
        .groupBy("host", "event_ts", "farm")
        .agg(F.max("sample_id").alias("sample_id"))
        .groupBy("host", "event_ts")
        .agg(F.max(struct("sample_id", "farm")).alias("last"))
        .select("host", "event_ts", "last.*", lit(None).cast("double").alias("reading"))
    )
    return find_runs(observations, ["host"], col("farm")).select(
        "host",
        col("state").alias("farm"),
        col("first_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        col("points").alias("observations"),
    )


def _count_messages_by_host(envelopes: DataFrame) -> DataFrame:
    return envelopes.groupBy("host").agg(count("*").alias("messages"))
