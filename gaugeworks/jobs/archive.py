"""Tables derived from the sample archive. None of these jobs modifies the archive itself."""

import re
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    max_by,
    unix_micros,
)

from gaugeworks.functions.clock import HOUR, MICROS_PER_SECOND, floor_time, from_micros
from gaugeworks.functions.series import series_hash
from gaugeworks.model import SERIES, SERIES_SCHEMA
from gaugeworks.operators.exposition import open_exposition, format_timestamped_lines
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.joins import lookup_join
from gaugeworks.operators.points import (
    deduplicate_samples,
    points,
    filter_usable_samples,
)
from gaugeworks.session import checkpoint
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import TextDocument, VersionedTable
from gaugeworks.sources.partitions import TimePartitionedTable, get_arrival_day_bounds

ROLLUP_SCHEMA = (
    f"{SERIES_SCHEMA}, hour_start timestamp, points bigint, min_reading double, "
    "max_reading double, mean_reading double, last_reading double"
)
_FILE_METADATA_SCHEMA = "path string, modificationTime timestamp, length bigint"

# Sketches have 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


class HourlyRollup:
    """Hourly aggregates of every series, for long-range dashboards.

    The table tracks processed archive files and an arrival-time high-water mark. A refresh
    recomputes only the hours affected by unprocessed files or later arrivals, however old those
    hours are. An archive that isn't backed by Parquet files is recomputed in full.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = TimePartitionedTable(
            spark, path, ROLLUP_SCHEMA, "hour_start", HOUR
        )
        self._taken = VersionedTable(spark, f"{path}/taken", _FILE_METADATA_SCHEMA)

    def refresh(self, history: DataFrame, until: datetime | None = None) -> None:
        """Refresh the rollup, optionally limited to arrivals before ``until``.

        The high-water mark never moves backwards, even if ``until`` precedes it.
        """
        arrival = col("arrived_at")
        hour = floor_time("event_ts", HOUR).alias("hour_start")
        high_water_mark = self.table.version.notes.get("latest_arrival")
        is_eligible = lit(True) if until is None else arrival < until
        files = _list_parquet_files(history)
        new_samples = history
        if high_water_mark is not None:
            is_eligible |= arrival <= from_micros(high_water_mark)
            if files is not None:
                recent_samples = history.filter(arrival >= from_micros(high_water_mark))
                new_samples = self._untaken(files).unionByName(
                    recent_samples, allowMissingColumns=True
                )
        hourly_groups = (
            filter_usable_samples(new_samples)
            .filter(is_eligible)
            .groupBy(hour, floor_time(arrival, HOUR))
        )
        affected_hours = checkpoint(
            hourly_groups.agg(F.max(arrival).alias("arrived_at"))
        )
        (max_arrival,) = affected_hours.agg(unix_micros(F.max(arrival))).first()
        if max_arrival is None:
            return
        self.table.cover(get_arrival_day_bounds(affected_hours))
        samples = filter_usable_samples(history).filter(is_eligible)
        hours = affected_hours.select("hour_start")
        if new_samples is not history:
            candidates = samples.filter(
                _build_time_range_filter(hours, self.table.partition_by)
            ).select("*", hour)
            samples = lookup_join(
                candidates, hours, ["hour_start"], ["sample_id"], "left_semi"
            )
        rollup = compute_hourly_statistics(points(samples))
        self.table.upsert(
            rollup,
            ["hour_start"],
            hours,
            latest_arrival=max(max_arrival, high_water_mark or max_arrival),
        )
        if files is not None:
            self._taken.replace(files)

    def _untaken(self, files: DataFrame) -> DataFrame:
        """Read the files that are new or have changed since the last refresh."""
        paths = [
            _escape_glob(row.path)
            for row in files.subtract(self._taken.read()).collect()
        ]
        return files.sparkSession.read.load(
            paths, "parquet", tables.METRIC_HISTORY_SCHEMA
        )


def compute_hourly_statistics(series_points: DataFrame) -> DataFrame:
    """Return the point count and the min, max, mean and last reading per series and hour."""
    return series_points.groupBy(
        *SERIES, floor_time("event_ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("points"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        avg("reading").alias("mean_reading"),
        max_by("reading", "event_ts").alias("last_reading"),
    )


def _list_parquet_files(history: DataFrame) -> DataFrame | None:
    """List input files with modification times and sizes, or return None if not Parquet-backed."""
    paths = [_escape_glob(unquote(uri)) for uri in history.inputFiles()]
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return None
    return history.sparkSession.read.load(paths, "binaryFile").drop("content")


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _build_time_range_filter(hours: DataFrame, partition: Column) -> Column:
    """Build a filter with one ``event_ts`` range per contiguous span, for predicate pushdown.

    Hours in a partition for clock-skewed samples share one range, outside the normal time range.
    """
    hour_micros = unix_micros("hour_start")
    ranges = []
    partition_bounds = hours.groupBy(partition).agg(
        F.min(hour_micros), F.max(hour_micros) + HOUR * MICROS_PER_SECOND
    )
    for start, end in sorted(row[1:] for row in partition_bounds.collect()):
        if ranges and start <= ranges[-1][1]:
            start = ranges[-1][0]
            end = max(end, ranges.pop()[1])
        ranges.append((start, end))
    condition = (
        "(event_ts >= timestamp_micros({:d}L) AND event_ts < timestamp_micros({:d}L))"
    )
    return expr(" OR ".join(condition.format(*bounds) for bounds in ranges))


class SeriesSketches:
    """HyperLogLog sketches of the active series per farm and arrival hour.

    Sketches are mergeable, so cardinality can be estimated for any range of hours without
    rescanning the archive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, "farm string, hour_start timestamp, sketch binary"
        )

    def build(self, history: DataFrame) -> None:
        """Rebuild the sketches from the full archive."""
        self.table.replace(
            history.groupBy(
                "farm", floor_time("arrived_at", HOUR).alias("hour_start")
            ).agg(hll_sketch_agg(series_hash(), SKETCH_PRECISION).alias("sketch"))
        )

    def estimates(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Estimate series cardinality per farm and hour, per farm, per hour and overall.

        ``scope`` identifies the grouping level. Only hours starting in ``[since, until)`` count.
        """
        sketches = self.table.read()
        if since is not None:
            sketches = sketches.filter(col("hour_start") >= since)
        if until is not None:
            sketches = sketches.filter(col("hour_start") < until)
        scope = lit(["farm_hour", "farm", "hour", "all"])[grouping_id().cast("int")]
        merged_sketches = sketches.cube("farm", "hour_start").agg(
            scope.alias("scope"), hll_union_agg("sketch").alias("sketch")
        )
        # Union each sketch with itself, as an unmerged sketch's estimate depends on input order.
        estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
        return merged_sketches.select(
            "scope", "farm", "hour_start", estimate.alias("series_estimate")
        )


def relabel_farms(history: DataFrame, rules: FarmRules, path: str) -> VersionedTable:
    """Write the deduplicated archive with new farm labels, keeping the original as ``old_farm``."""
    table = VersionedTable(
        history.sparkSession, path, f"{tables.METRIC_HISTORY_SCHEMA}, old_farm string"
    )
    table.replace(
        rules.tag(deduplicate_samples(history).withColumn("old_farm", col("farm")))
    )
    return table


def export_exposition(
    history: DataFrame, path: str, compression: str = "none"
) -> TextDocument:
    """Write all points as timestamped text to ``PATH/exposition``, for bulk loading.

    Every line repeats its labels, so plain text is about 15 times the size of the archive. With
    ``compression="gzip"``, concatenating the part files in name order yields one gzip stream.
    """
    document = open_exposition(history.sparkSession, path)
    document.replace(format_timestamped_lines(points(history)), compression)
    return document
