"""Exact deduplication using deterministic block ids and only Spark SQL functions.

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique
integer id (the ``name`` column). Adjacent pairs of ids are then assigned ids in the same way until
one remains per text (Karp, Miller and Rosenberg, 1972). Block hashes are only used for
partitioning, so a collision cannot make different documents equal. Block contents are shuffled
once; all later shuffles carry ids.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    dense_rank,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from gaugeworks.llm.documents import document_key, select_rows_by_key, sanitized_text
from gaugeworks.operators.joins import SaltedGroups
from gaugeworks.session import checkpoint

BLOCK_CHARS = 1024
# Number of most frequent values that get their ids from a broadcast table (up to 16 MiB of blocks).
FREQUENT_VALUES = 4096
# Fraction of documents sampled to find frequent blocks. Affects partitioning only, not results.
PROBE_FRACTION = 0.02

_NUM_BUCKETS = 2**24
_LEVELS = 64
_PADDING_ID = 0

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to one space, treating null as empty."""
    return regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
    ).alias("text")


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group rows with identical normalised text, regardless of text length.

    Exactly one row per group is kept, even if rows are repeated: the one with the smallest id
    (nulls last). Null and empty texts belong to the same group.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``identity`` (a
        content id valid only within this call), and the ``document`` key of the normalised text.
    """
    sampled_blocks = _split_into_blocks(
        docs.sample(fraction=PROBE_FRACTION, seed=1), block_chars
    )
    block_ids = checkpoint(
        _assign_value_ids(
            _split_into_blocks(docs, block_chars), ["block"], sampled_blocks
        )
    )
    doc_rows = block_ids.filter(F.col("position") == 0).select(
        "document", monotonically_increasing_id().alias("serial")
    )
    members = checkpoint(doc_rows.join(_reduce_to_content_ids(block_ids), "document"))
    groups = SaltedGroups(members, ["identity"], ["serial"])
    group_stats = groups.totals(
        F.min(struct("document", "serial")).alias("first"),
        count("*").alias("group_size"),
    )
    return groups.join_back(group_stats).select(
        "document.doc_id",
        F.col("first.document.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("first.serial")).alias("kept"),
        "identity",
        "document",
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    keys_to_keep = (
        find_exact_duplicates(docs, block_chars).filter("kept").select("document")
    )
    return select_rows_by_key(docs, document_key(normalised_text()), keys_to_keep)


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Split each text into ``width`` blocks; an empty text produces one empty block."""
    blocks = regexp_extract_all("text", lit(rf"(?s).{{1,{block_chars}}}+|\A\z"), 0)
    texts = docs.select("doc_id", normalised_text())
    keyed_docs = texts.select(document_key(F.col("text")), blocks.alias("all"))
    return keyed_docs.withColumn("width", size("all")).select(
        "document", "width", posexplode_outer("all").alias("position", "block")
    )


def _reduce_to_content_ids(block_ids: DataFrame) -> DataFrame:
    """Reduce each document's block ids pairwise; the final id and its level form ``identity``."""
    (max_width,) = block_ids.agg(F.max("width")).first()
    levels = [block_ids]
    for _ in range(((max_width or 1) - 1).bit_length()):
        pairs = _pair_adjacent_blocks(levels[-1].filter(F.col("width") > 1))
        levels.append(checkpoint(_assign_value_ids(pairs, ["left", "right"], pairs)))
    content_ids_by_level = [
        level.filter(F.col("width") == 1).select(
            "document", (F.col("name") * _LEVELS + height).alias("identity")
        )
        for height, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, content_ids_by_level).distinct()


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    is_left = F.col("position") % 2 == 0
    return block_ids.groupBy(
        "document",
        shiftright(F.col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(
        F.max(when(is_left, F.col("name"))).alias("left"),
        coalesce(F.max(when(~is_left, F.col("name"))), lit(_PADDING_ID)).alias("right"),
    )


def _assign_value_ids(
    df: DataFrame, value_cols: Sequence[str], sample_df: DataFrame
) -> DataFrame:
    """Replace ``value_cols`` with a ``name`` column holding a unique id per distinct value.

    An id combines the value's bucket and its dense rank within that bucket. The most frequent
    values in ``sample_df`` would cause skew, so they get negative ids from a small sorted broadcast
    table, and their rows are spread across buckets with the value columns set to null.
    """
    counts = sample_df.groupBy(*value_cols).count().filter(F.col("count") > 1)
    hot_keys = counts.orderBy(desc("count"), *value_cols).limit(FREQUENT_VALUES)
    hot_keys = hot_keys.select(
        *value_cols, (-row_number().over(Window.orderBy(*value_cols))).alias("name")
    )
    needs_id = F.col("name").isNull()
    bucket_hash = when(needs_id, xxhash64(*value_cols)).otherwise(
        xxhash64("document", "position")
    )
    bucketed = df.join(broadcast(hot_keys), list(value_cols), "left").withColumns(
        {"bucket": pmod(bucket_hash, _NUM_BUCKETS)}
        | {col: when(needs_id, F.col(col)) for col in value_cols}
    )
    rank = (
        dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*value_cols))
        .cast("long")
    )
    value_id = coalesce("name", rank * _NUM_BUCKETS + F.col("bucket"))
    return bucketed.select("document", "width", "position", value_id.alias("name"))
