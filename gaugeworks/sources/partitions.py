"""Table partitioning by time period and by series hash bucket."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    when,
)

from gaugeworks.functions.clock import DAY, HOUR, MINUTE, time_bucket_index
from gaugeworks.functions.series import series_hash
from gaugeworks.sources.outputs import VersionedTable

NUM_SERIES_BUCKETS = 8
# Number of overflow partitions on each side of a table's calendar range.
NUM_OUT_OF_RANGE_BUCKETS = 8


def time_partition(time: Column | str, seconds: int) -> Column:
    """Return a timestamp's UTC partition value, such as ``2025-06-01`` or ``2025-06-01T1230``.

    Values sort chronologically. Use only with trusted timestamps, such as arrival time.
    """
    day = date_from_unix_date(time_bucket_index(time, DAY).cast("int")).cast("string")
    if seconds == DAY:
        return day
    start_seconds = pmod(time_bucket_index(time, seconds) * seconds, DAY)
    hhmm = floor(start_seconds / HOUR) * 100 + floor(start_seconds % HOUR / MINUTE)
    return concat(day, lit("T"), lpad(hhmm.cast("string"), 4, "0"))


def series_bucket() -> Column:
    """Return the hash bucket of a row's series, in ``[0, NUM_SERIES_BUCKETS)``."""
    return pmod(series_hash(), NUM_SERIES_BUCKETS)


def get_arrival_day_bounds(df: DataFrame) -> list[int]:
    """Return the arrival range in epoch days, padded by a day on each side, or ``[]`` if empty."""
    day = time_bucket_index("arrived_at", DAY)
    first_day, last_day = df.agg(F.min(day), F.max(day)).first()
    return [] if first_day is None else [first_day - 1, last_day + 1]


class TimePartitionedTable(VersionedTable):
    """A table partitioned by untrusted, host-reported timestamps.

    Its *calendar* is the range of days on which rows have arrived. Each period in that range has
    its own partition. All others share a few ``early`` and ``ahead`` overflow partitions, so rows
    from skewed clocks neither inflate the partition count nor mix with in-range rows. Null
    timestamps go to ``untimed``.

    Args:
        spark: The session used for reads.
        path: The table's root directory.
        schema: The table schema, as a DDL string.
        time: The timestamp column to partition by.
        seconds: The period length, which must divide a day evenly.
        bucket: A bucket number that subpartitions each period, or null for no bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: Column | str,
        seconds: int,
        bucket: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._time = time
        self._seconds = seconds
        self._bucket = lit(bucket)
        self._use_calendar(self.version.notes.get("calendar", []))

    def cover(self, day_bounds: list[int]) -> None:
        """Extend the calendar to include bounds from :func:`get_arrival_day_bounds`.

        Overflow rows that are now in range are moved to their regular partitions.
        """
        all_bounds = [*self.calendar, *day_bounds]
        merged = [min(all_bounds), max(all_bounds)] if all_bounds else []
        extended = [
            side
            for side, a, b in zip(("early", "ahead"), self.calendar, merged)
            if a != b
        ]
        to_rewrite = [
            name for name in self.version.folders if name.startswith(tuple(extended))
        ]
        self._use_calendar(merged)
        if to_rewrite:
            self.append(self.read(to_rewrite), replacing=to_rewrite)

    def append(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        order: Sequence[str] = (),
        **notes
    ) -> None:
        """Append ``df`` and record the calendar used to partition it in the commit metadata."""
        super().append(df, replacing, order, calendar=self.calendar, **notes)

    def _use_calendar(self, calendar: list[int]) -> None:
        first_day, last_day = calendar or (0, -1)
        day = time_bucket_index(self._time, DAY)
        overflow_bucket = pmod(
            time_bucket_index(self._time, self._seconds), NUM_OUT_OF_RANGE_BUCKETS
        ).cast("string")
        period = (
            when(day < first_day, concat(lit("early"), overflow_bucket))
            .when(day > last_day, concat(lit("ahead"), overflow_bucket))
            .otherwise(
                coalesce(time_partition(self._time, self._seconds), lit("untimed"))
            )
        )
        self.calendar = calendar
        self.partition_by = concat_ws("_", period, self._bucket.cast("string"))
