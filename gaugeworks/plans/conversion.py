"""Named queries on raw messages: envelopes, farms, line classes and conversion health."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, lit

from gaugeworks.analytics import conversion_health, counters, rule_audits
from gaugeworks.functions.numbers import matched_number
from gaugeworks.jobs import backfill
from gaugeworks.model import SERIES
from gaugeworks.operators.conversion import (
    convert_messages,
    extract_gauges,
    extract_class_gauges,
    restore_raw_messages,
)
from gaugeworks.operators.envelopes import parse_valid_envelopes
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.line_classes import (
    LineClass,
    get_built_in_class,
    gauge,
    register,
)
from gaugeworks.session import work_folder
from gaugeworks.sources import tables
from gaugeworks.sources.rule_files import parse_rule_files


def normalise_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host, component, class and line from valid messages in either shipper format."""
    envelopes = parse_valid_envelopes(tables.raw_messages(spark, data_dir))
    return envelopes.select(
        "message_id", "host", "component", "message_class", "message"
    )


def resolve_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farm and the rank of the matching rule for each valid message."""
    envelopes = parse_valid_envelopes(tables.raw_messages(spark, data_dir))
    return (
        _rules(spark, data_dir)
        .tag(envelopes)
        .select("message_id", "host", "farm", "rule_rank")
    )


def load_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rules of each deployed rule file, or the reason none were loaded."""
    return parse_rule_files(tables.farm_rule_files(spark, data_dir)).drop("deployed_at")


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that the proposed rules would reassign to another farm, with message counts."""
    envelopes = parse_valid_envelopes(tables.raw_messages(spark, data_dir))
    proposed_rules = FarmRules(tables.proposed_farm_rules(spark, data_dir))
    return rule_audits.compute_rule_change_impact(
        envelopes, _rules(spark, data_dir), proposed_rules
    )


def rule_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which farm rules assign hosts and which are unused or shadowed by earlier rules."""
    envelopes = parse_valid_envelopes(tables.raw_messages(spark, data_dir))
    return rule_audits.audit_rule_usage(envelopes, tables.farm_rules(spark, data_dir))


def extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three rates and the total from each event counter line."""
    return _extract(spark, data_dir, "COVERAGE", "metric", "interval_label")


def extract_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract database cluster members' terms, timers, backlogs, disconnections and log ranges."""
    return _extract(spark, data_dir, "CLUSTER", "metric")


def extract_stopwatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six timing statistics for each operation in a stopwatch report."""
    return _extract(spark, data_dir, "STOPWATCH", "metric", "info")


def extract_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the named metrics from each memory report."""
    return _extract(spark, data_dir, "MEMORY", "metric")


def extract_northd_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract control daemon roles, encoded as 1 (active), 0.5 (standby), -1 (paused), else 0."""
    return _extract(spark, data_dir, "NORTHD_STATUS")


def extract_inc_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recompute, compute and cancel counts for each engine node."""
    return _extract(spark, data_dir, "INC_ENGINE", "metric", "info")


def extract_lflow_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven fields from each flow cache report."""
    return _extract(spark, data_dir, "LFLOW_CACHE", "metric")


def extract_dpctl_ct_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tracked connection count for each protocol."""
    return _extract(spark, data_dir, "DPCTL_CT_STATS", "metric")


def extract_fdb_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract MAC table occupancy, capacity and event counts."""
    return _extract(spark, data_dir, "FDB_STATS", "metric")


def extract_other_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract generic named counts."""
    return _extract(spark, data_dir, "OTHER_COUNT", "metric")


def extract_ofctl_dump_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve counters for each switch port, using -1 for unknown values."""
    return _extract(spark, data_dir, "OFCTL_DUMP_PORTS", "metric", "port")


def _parse_link_probe(peer: Column, microseconds: Column) -> Column:
    return array(gauge(matched_number(microseconds), metric=concat(lit("peer_"), peer)))


LINK_PROBE = LineClass(
    tag="LINK_PROBE",
    head=r"\[LINK_PROBE\] \[(.*?)\] peer ([0-9]+) answered after ([0-9]+) usec",
    gauges=_parse_link_probe,
)


def register_custom_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gauges for all built-in line classes plus the custom ``LINK_PROBE`` class."""
    messages = tables.raw_messages(spark, data_dir)
    gauges = extract_gauges(messages, _rules(spark, data_dir), register(LINK_PROBE))
    return gauges.select("message_id", "ord", *SERIES, "sample_time", "reading")


def backfill_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metrics and rejects from the full dump and return the long-format metrics table."""
    job = backfill.MetricsBackfill(spark, work_folder(spark, "backfill"))
    job.run(tables.raw_messages(spark, data_dir), _rules(spark, data_dir))
    return job.metrics()


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that yield no records and return their position, reason and evidence."""
    messages = tables.raw_messages(spark, data_dir)
    return (
        backfill.quarantine(messages, work_folder(spark, "quarantine"))
        .read()
        .drop("payload")
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages with ``LINK_PROBE`` registered and return recovered gauges."""
    messages = tables.raw_messages(spark, data_dir)
    rejects = backfill.quarantine(messages, work_folder(spark, "quarantine")).read()
    gauges = extract_gauges(
        restore_raw_messages(rejects), _rules(spark, data_dir), register(LINK_PROBE)
    )
    return gauges.select("message_id", "ord", *SERIES, "sample_time", "reading")


def farm_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak one-minute rate per farm and event counter from raw messages."""
    messages = tables.raw_messages(spark, data_dir)
    rates = extract_class_gauges(
        messages, _rules(spark, data_dir), get_built_in_class("COVERAGE")
    )
    return counters.farm_event_rates(rates)


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion outcome and record count for each message."""
    converted = convert_messages(tables.raw_messages(spark, data_dir))
    return converted.select("message_id", "message_class", "outcome", "record_count")


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, records and hosts per farm, class and outcome."""
    converted = convert_messages(tables.raw_messages(spark, data_dir))
    return conversion_health.count_conversion_outcomes(
        converted, _rules(spark, data_dir)
    )


def unparsed_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsed lines by pattern to show the largest gaps in parser coverage."""
    return conversion_health.unparsed_line_shapes(
        convert_messages(tables.raw_messages(spark, data_dir))
    )


def envelope_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types sent by shippers to detect schema drift."""
    return conversion_health.profile_envelope_keys(tables.raw_messages(spark, data_dir))


def _rules(spark: SparkSession, data_dir: str) -> FarmRules:
    return FarmRules(tables.farm_rules(spark, data_dir))


def _extract(spark: SparkSession, data_dir: str, tag: str, *labels: str) -> DataFrame:
    messages = tables.raw_messages(spark, data_dir)
    return extract_class_gauges(
        messages, _rules(spark, data_dir), get_built_in_class(tag)
    ).select(
        "message_id",
        "ord",
        "host",
        "component",
        "farm",
        "sample_time",
        *labels,
        "reading"
    )
