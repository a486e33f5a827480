"""Shared helpers for reading document columns, building row keys and applying results to rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)


def doc_id() -> Column:
    """Return ``doc_id`` cast to long. Ids may be null or duplicated."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``sanitized_text`` as UTF-8, which Python splits on the six ASCII whitespace bytes."""
    return sanitized_text().cast("binary").alias("text")


def document_key(text: Column) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids.

    The key depends only on the row, so it is stable across task retries. Keys sort by id (nulls
    last), then by text digest. Rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        doc_id(),
        unhex(sha2(text, 256)).alias("digest"),
    ).alias("document")


def select_rows_by_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one full row per ``document`` key in ``keys_to_keep``, shuffling the rows once.

    Rows that share a key are deduplicated deterministically using a hash of all columns.
    """
    keyed_rows = docs.select(key, struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("document").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(keys_to_keep, "document", "left_semi").select("row.*")


def unpack_row_with_results(
    columns: Sequence[str], results: Mapping[str, Column]
) -> list[Column]:
    """Unpack the ``row`` struct. Results replace columns of the same name or are appended."""
    columns_by_name = {name: col("row")[name] for name in columns} | results
    return [
        *{
            name.lower(): column.alias(name) for name, column in columns_by_name.items()
        }.values()
    ]
