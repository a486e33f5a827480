"""Detect data lost or duplicated by log shippers, using each line's byte offset in its file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    octet_length,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from gaugeworks.functions.clock import HOUR, floor_time, parse_sample_time
from gaugeworks.functions.numbers import sum_where
from gaugeworks.operators.envelopes import ENVELOPE, with_payload_json
from gaugeworks.operators.ordered import with_previous
from gaugeworks.session import checkpoint

_FILE_KEYS = ["host", "log_path"]


def find_shipper_file_gaps(messages: DataFrame) -> DataFrame:
    """Count missing bytes and resent lines per host and log file.

    Only nested envelopes have offsets. A line counts as resent if both its offset and text match
    another's. Lines are processed in write order, and a backward jump in offset indicates a log
    rotation. Gaps are measured between lines of the same file generation, so bytes before its first
    line or after its last aren't counted as missing.
    """
    lines = checkpoint(_get_distinct_lines(messages))
    order_cols = ["written_at", "start", "arrived_at", "end"]
    hour = floor_time("written_at", HOUR)
    lag_cols = ["written_at", "arrived_at", "end"]
    line_pairs = with_previous(
        _fill_missing_timestamps(lines), _FILE_KEYS, order_cols, hour, lag_cols
    )
    offset_gap = col("start") - col("previous_end")
    # For lines written in the same second, only arrival order distinguishes a rotation from a gap.
    arrived_earlier = (col("written_at") == col("previous_written_at")) & (
        col("arrived_at") < col("previous_arrived_at")
    )
    is_gap = (offset_gap > 0) & ~arrived_earlier
    gap_stats = line_pairs.groupBy(_FILE_KEYS).agg(
        count_if((offset_gap != 0) & ~is_gap).alias("rotations"),
        count_if(is_gap).alias("gaps"),
        sum_where(is_gap, offset_gap).alias("missing_bytes"),
    )
    totals = lines.groupBy(_FILE_KEYS).agg(
        count("*").alias("lines"),
        F.sum(col("deliveries") - 1).alias("resent_lines"),
        F.sum("bytes").alias("received_bytes"),
    )
    return totals.join(gap_stats, _FILE_KEYS, "left").select(
        *totals.columns,
        *(zeroifnull(name).alias(name) for name in gap_stats.drop(*_FILE_KEYS).columns)
    )


def _get_distinct_lines(messages: DataFrame) -> DataFrame:
    text = col("text")
    line_ts = parse_sample_time(regexp_extract(text, r"\[([0-9-]{10} [0-9:]{8})\]", 1))
    return (
        with_payload_json(messages)
        .select(
            ENVELOPE["host"]["name"].text().alias("host"),
            ENVELOPE["log"]["file"]["path"].text().alias("log_path"),
            ENVELOPE["log"]["offset"].integer().cast("decimal(20, 0)").alias("start"),
            ENVELOPE["message"].text().alias("text"),
            "arrived_at",
        )
        .dropna()
        .groupBy(*_FILE_KEYS, "start", xxhash64(text).alias("text_hash"))
        .agg(
            count("*").alias("deliveries"),
            F.max(octet_length(text) + len("\n")).alias("bytes"),
            F.max(line_ts).alias("written_at"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .withColumn("end", col("start") + col("bytes"))
    )


def _fill_missing_timestamps(lines: DataFrame) -> DataFrame:
    """Fill a null ``written_at`` from an adjacent line, falling back to the arrival time."""
    with_ts = lines.dropna(subset="written_at")
    without_ts = lines.filter(isnull("written_at"))
    for offset_col, neighbor_offset_col in (("start", "end"), ("end", "start")):
        # Offsets are reused after rotation, so only match lines that arrived in the same hour.
        hour = floor_time("arrived_at", HOUR).alias("hour")
        neighbors = with_ts.groupBy(
            *_FILE_KEYS, hour, col(neighbor_offset_col).alias(offset_col)
        ).agg(F.max("written_at").alias("borrowed"))
        without_ts = (
            without_ts.select("*", hour)
            .join(neighbors, [*_FILE_KEYS, "hour", offset_col], "left")
            .withColumn("written_at", coalesce("written_at", "borrowed"))
            .select(lines.columns)
        )
    return with_ts.union(
        without_ts.withColumn("written_at", coalesce("written_at", "arrived_at"))
    )
