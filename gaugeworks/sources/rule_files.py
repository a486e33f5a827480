"""Farm rule files: YAML with an ordered list ``farm_rules`` of ``pattern`` and ``farm`` entries.

A missing or invalid file never fails a job. It is treated as an empty rule set.
"""

import logging
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, udf

from gaugeworks.logs import log_event
from gaugeworks.model import FALLBACK_FARM
from gaugeworks.session import checkpoint
from gaugeworks.sources import tables
from gaugeworks.sources.files import HadoopFileSystem

try:
    import yaml
except ImportError:
    yaml = None

_LOG = logging.getLogger(__name__)

LOADED = "loaded"


class RuleFile(NamedTuple):
    """A file's status (``loaded``, ``missing``, ``invalid`` or ``no_rules``) and its rules."""

    status: str
    rules: list[tuple[int, str, str]]


def parse_rule_file(text: str | bytes | None) -> RuleFile:
    """Parse and validate a rule file's contents; None means the file is missing."""
    if yaml is None:
        raise ImportError("reading farm rule files needs PyYAML")
    if text is None:
        return RuleFile("missing", [])
    try:
        document = yaml.safe_load(text)
    except Exception:
        # Besides YAML errors, the loader propagates exceptions from int(), date() and others.
        return RuleFile("invalid", [])
    entries = document.get("farm_rules") if isinstance(document, dict) else None
    if not (isinstance(entries, list) and entries and all(map(_is_rule, entries))):
        return RuleFile("no_rules", [])
    rules = [
        (rank, _get_text(entry, "pattern", ""), _get_text(entry, "farm", FALLBACK_FARM))
        for rank, entry in enumerate(entries, start=1)
    ]
    return RuleFile(LOADED, rules)


def parse_rule_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``yaml_text`` into a ``status`` and one row per rule (one row if it has none)."""
    result_type = (
        f"struct<status string, rules array<struct<{tables.FARM_RULES_SCHEMA}>>>"
    )
    parse_udf = udf(
        lambda text: tuple(parse_rule_file(text)), result_type, useArrow=True
    )
    passthrough_cols = files_df.drop("yaml_text").columns
    parsed_df = files_df.withColumn("file", parse_udf("yaml_text"))
    return parsed_df.select(
        *passthrough_cols, "file.status", inline_outer("file.rules")
    )


def read_deployments(files_df: DataFrame) -> DataFrame:
    """Return the checkpointed result of :func:`parse_rule_files`; warn for each unusable file."""
    rules_df = checkpoint(parse_rule_files(files_df))
    unusable_df = rules_df.filter(col("status") != LOADED).select("status", "file_id")
    for status, file_id in unusable_df.toLocalIterator():
        _warn_unusable_file(status, file_id=file_id)
    return rules_df


def read_rules(spark: SparkSession, location: str) -> DataFrame:
    """Read rules from Parquet if the location ends in ``.parquet``, otherwise from YAML."""
    if location.rstrip("/").endswith(".parquet"):
        return tables.read(spark, location, tables.FARM_RULES_SCHEMA)
    fs = HadoopFileSystem(spark, location)
    status, rules = parse_rule_file(
        fs.read_bytes(location) if fs.is_file(location) else None
    )
    if status == LOADED:
        log_event(
            _LOG,
            logging.INFO,
            "rules read",
            config_path=location,
            rule_count=len(rules),
        )
    else:
        _warn_unusable_file(status, config_path=location)
    schema = pa.struct(
        {"rule_rank": pa.int64(), "host_pattern": pa.string(), "farm": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rules, schema)))


def _warn_unusable_file(status: str, **context: object) -> None:
    message = "rule file missing" if status == "missing" else "rule file unusable"
    log_event(_LOG, logging.WARNING, message, status=status, **context)


def _is_rule(entry: object) -> bool:
    return isinstance(entry, dict) and all(
        isinstance(entry.get(key), str | None) for key in ("pattern", "farm")
    )


def _get_text(entry: dict, key: str, default: str) -> str:
    """Return a string field or its default, replacing unpaired surrogates.

    YAML escapes can produce surrogates, which UTF-8 can't encode.
    """
    value = default if entry.get(key) is None else entry[key]
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
