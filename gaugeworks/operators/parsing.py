"""A predicate pushdown barrier for expensive columns, and strict JSON parsing built on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, when

from gaugeworks.functions.json_values import (
    Json,
    parse_json_with_sentinel,
    is_single_json_value,
)


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reference instead of recomputing.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. It can't do that through a generator, so this adds one that yields a single row.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def with_parsed_json(df: DataFrame, text: Column, document: Json) -> DataFrame:
    """Parse ``text`` into the column behind ``document``; null unless it is exactly one JSON value.

    This enables duplicate JSON keys for the whole session; the last occurrence of a key is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    source, parsed = col("_text"), col("_parsed")
    parsed_df = df.withColumn("_text", text).withColumn(
        "_parsed", parse_json_with_sentinel(source)
    )
    valid_json = when(is_single_json_value(parsed, source), parsed)
    return with_pushdown_barrier(parsed_df, document.column, valid_json).drop(
        "_text", "_parsed"
    )
