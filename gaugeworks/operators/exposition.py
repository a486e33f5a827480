"""The text exposition format that monitoring systems scrape or bulk load.

Lines are globally sorted using range partitioning, so concatenating the part files in name order
produces one document, and no family or series has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    substring_index,
    unix_millis,
    when,
)

from gaugeworks.functions.series import series_text
from gaugeworks.sources.outputs import TextDocument


def open_exposition(spark: SparkSession, path: str) -> TextDocument:
    """Open the text document at ``PATH/exposition``. Each write overwrites it in full."""
    return TextDocument(spark, path, "exposition")


def format_sample_line() -> Column:
    """Format a row's series and ``reading`` as a sample line, without a trailing newline."""
    return concat_ws(" ", series_text(), _format_reading()).alias("value")


def format_type_line() -> Column:
    """Format the ``# TYPE`` header line for a ``family``."""
    return concat(lit("# TYPE "), "family", lit(" gauge")).alias("value")


def format_current_lines(gauges: DataFrame) -> DataFrame:
    """Return one line per gauge, grouped by family under a ``# TYPE`` header."""
    samples = gauges.select(
        "family", lit(True).alias("is_sample"), format_sample_line()
    )
    headers = gauges.select("family", lit(False).alias("is_sample"), format_type_line())
    lines = samples.unionByName(headers.distinct())
    return lines.orderBy("family", "is_sample", "value").select("value")


def format_timestamped_lines(points: DataFrame) -> DataFrame:
    """Return one line per point with its time in epoch milliseconds, sorted by series and time."""
    samples = points.select(series_text().alias("series_text"), "event_ts", "reading")
    line = concat_ws(" ", "series_text", _format_reading(), unix_millis("event_ts"))
    return samples.orderBy("series_text", "event_ts").select(line.alias("value"))


def parse_current_lines(lines: DataFrame) -> DataFrame:
    """Parse :func:`format_current_lines` output into ``family``, ``series_text``, ``reading``."""
    return lines.filter(~col("value").startswith("# TYPE ")).select(
        substring_index("value", "{", 1).alias("family"),
        _strip_trailing_tokens(1).alias("series_text"),
        substring_index("value", " ", -1).cast("double").alias("reading"),
    )


def parse_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Parse :func:`format_timestamped_lines` output into ``series_text``, ``epoch_ms``, ``reading``."""
    reading_and_timestamp = substring_index("value", " ", -2)
    return lines.select(
        _strip_trailing_tokens(2).alias("series_text"),
        substring_index(reading_and_timestamp, " ", -1).cast("long").alias("epoch_ms"),
        substring_index(reading_and_timestamp, " ", 1).cast("double").alias("reading"),
    )


def _format_reading() -> Column:
    reading = col("reading")
    return (
        when(reading == float("inf"), "+Inf")
        .when(reading == float("-inf"), "-Inf")
        .otherwise(reading.cast("string"))
    )


def _strip_trailing_tokens(num_tokens: int) -> Column:
    suffix = substring_index("value", " ", -num_tokens)
    return left("value", length("value") - length(suffix) - 1)
