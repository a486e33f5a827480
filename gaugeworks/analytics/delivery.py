"""Reports on the completeness, duplication and latency of delivery from hosts to topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from gaugeworks.functions.clock import HOUR, floor_time, seconds_between
from gaugeworks.functions.numbers import sum_where
from gaugeworks.model import GAUGE_TTL_SECONDS, SERIES
from gaugeworks.operators.gauges import latest_arrival
from gaugeworks.operators.joins import null_safe_join
from gaugeworks.operators.ordered import is_hot_key, with_preceding_aggregates
from gaugeworks.operators.points import filter_usable_samples
from gaugeworks.operators.quantiles import (
    compute_order_statistics,
    percentile_position,
    value_counts,
)
from gaugeworks.session import checkpoint

# 1.5 times the archive's five-minute reporting interval.
GAP_THRESHOLD_SECONDS = 450


def audit_topic_partitions(topic_dump: DataFrame) -> DataFrame:
    """Return the size, missing offsets and relative load of each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. No sort is needed: a run of
    consecutive offsets starts at each set bit whose preceding bit, in the same or the previous
    word, is unset.
    """
    partition_keys = ["topic", "partition_id"]
    offset_mask = expr("shiftleft(1L, CAST(msg_offset & 63 AS int))")
    bitmaps = topic_dump.groupBy(
        *partition_keys, shiftright("msg_offset", 6).alias("word")
    ).agg(
        bit_or(offset_mask).alias("bits"),
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    # Emit each word at its own index, and also at the next as a carry if its top (sign) bit is set.
    bits, word_index = col("bits"), col("word")
    target_indexes = when(bits < 0, array(word_index, word_index + 1)).otherwise(
        array(word_index)
    )
    is_own_index = col("seam") == word_index
    word_cols = ("bits", "messages", "first_offset", "last_offset", "payload_bytes")
    bitmaps_with_carry = (
        bitmaps.withColumn("seam", explode(target_indexes))
        .groupBy(*partition_keys, "seam")
        .agg(
            *(F.max(when(is_own_index, col(name))).alias(name) for name in word_cols),
            count_if(~is_own_index).alias("carry"),
        )
    )
    run_starts = bits.bitwiseAND(
        bitwise_not(shiftleft(bits, 1).bitwiseOR(col("carry")))
    )
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    partition_stats = bitmaps_with_carry.groupBy(*partition_keys).agg(
        F.sum("messages").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - F.sum(bit_count(bits)) + 1).alias(
            "missing_offsets"
        ),
        (F.sum(bit_count(run_starts)) - 1).alias("holes"),
        zeroifnull(F.sum("payload_bytes")).alias("payload_bytes"),
    )
    mean_load = avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", col("messages") / mean_load)


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Find payloads delivered more than once, shuffling SHA-256 digests instead of full payloads."""
    payload_size = octet_length("payload")
    delivery_stats = (
        messages.filter(payload_size > 0)
        .groupBy(
            unhex(sha2("payload", 256)).alias("digest"), payload_size.alias("size")
        )
        .agg(
            F.min(struct("arrived_at", "message_id")).alias("first"),
            count("*").alias("deliveries"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return delivery_stats.filter(col("deliveries") > 1).select(
        col("first.message_id").alias("first_message_id"),
        "deliveries",
        col("first.arrived_at").alias("first_arrival"),
        "last_arrival",
        (col("size") * (col("deliveries") - 1)).alias("wasted_bytes"),
    )


def find_conflicting_samples(history: DataFrame) -> DataFrame:
    """Return the hosts and families with different readings for the same series and timestamp.

    Occasional conflicts are corrections. A high rate means that several machines share a hostname.
    """
    is_conflict = col("is_conflict")
    return (
        filter_usable_samples(history)
        .groupBy(*SERIES, "event_ts")
        .agg(
            (F.min("sample_id") < F.max("sample_id")).alias("is_resent"),
            (F.min("reading") < F.max("reading")).alias("is_conflict"),
        )
        .groupBy("host", "family")
        .agg(
            count("*").alias("points"),
            count_if("is_resent").alias("resent_points"),
            count_if(is_conflict).alias("conflicting_points"),
            F.max(when(is_conflict, col("event_ts"))).alias("last_conflict_at"),
        )
        .filter(col("conflicting_points") > 0)
        .withColumn("conflict_share", col("conflicting_points") / col("points"))
    )


def find_out_of_order_updates(valid_records: DataFrame) -> DataFrame:
    """Return the records that arrived after a newer sample of the same series."""
    timestamped = valid_records.filter(isnotnull("event_ts"))
    timestamped = checkpoint(
        timestamped.select("record_id", *SERIES, "event_ts", "arrived_at")
    )
    arrival_second = floor_time("arrived_at", 1)
    arrival_hour = floor_time("arrived_at", HOUR)
    with_newest_ts = with_preceding_aggregates(
        timestamped,
        SERIES,
        ["arrived_at", "record_id"],
        when(is_hot_key(timestamped, SERIES), arrival_second).otherwise(arrival_hour),
        newest_ts=(F.max, col("event_ts")),
    )
    lag_seconds = unix_seconds("newest_ts") - unix_seconds("event_ts")
    return with_newest_ts.filter(lag_seconds > 0).select(
        "record_id",
        *SERIES,
        "event_ts",
        "newest_ts",
        lag_seconds.alias("seconds_behind"),
    )


def delivery_delay(history: DataFrame) -> DataFrame:
    """Return exact per-host statistics for the delay from event time to arrival, in seconds.

    A sample is late if its delay exceeds the gauge TTL. Future samples have a negative delay, which
    means the host's clock is ahead of the broker's.
    """
    delay = seconds_between("event_ts", "arrived_at").alias("delay")
    samples = (
        history.filter(isnotnull("event_ts"))
        .select("sample_id", "host", delay)
        .distinct()
    )
    delay_counts = value_counts(samples, ["host"], col("delay"))
    quantiles = compute_order_statistics(
        delay_counts,
        ["host"],
        median_delay=percentile_position(50),
        p99_delay=percentile_position(99),
    )
    outlier_stats = delay_counts.groupBy("host").agg(
        F.max("value").alias("max_delay"),
        sum_where(col("value") > GAUGE_TTL_SECONDS, "occurrences").alias(
            "late_samples"
        ),
        sum_where(col("value") < 0, "occurrences").alias("future_samples"),
    )
    return null_safe_join(
        quantiles.withColumnRenamed("size", "samples"), outlier_stats, ["host"]
    )


def reporting_gaps(
    history: DataFrame, threshold_seconds: int = GAP_THRESHOLD_SECONDS
) -> DataFrame:
    """Return gaps longer than ``threshold_seconds`` during which no data arrived from a host.

    ``silent_until`` is null if the gap is still open at the archive's latest arrival. Such a gap
    cannot fit inside a bucket of ``threshold_seconds``, so arrivals are pre-aggregated to one row
    per host and bucket, regardless of the host's volume.
    """
    buckets = history.groupBy(
        "host", floor_time("arrived_at", threshold_seconds).alias("period")
    ).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("silent_from"),
    )
    next_arrival = lead("first_arrival").over(
        Window.partitionBy("host").orderBy("period")
    )
    gap_end = coalesce("silent_until", latest_arrival(history))
    return (
        buckets.select("host", "silent_from", next_arrival.alias("silent_until"))
        .withColumn("silent_seconds", seconds_between("silent_from", gap_end))
        .filter(col("silent_seconds") > threshold_seconds)
    )
