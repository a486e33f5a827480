"""Pseudonymize PII with surrogates that are consistent across the corpus.

The first pass collects the distinct entities and generates a keyed surrogate for each. Surrogates
that collide with a real value in the corpus or with another entity's surrogate are regenerated
until no collisions remain. Most entities keep their first surrogate, which the second pass can
recompute. Only the exceptions are joined to the documents, so no text is shuffled as long as their
measured size is small.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gaugeworks.llm.batches import iter_values
from gaugeworks.llm.documents import unpack_row_with_results, sanitized_text
from gaugeworks.llm.entities import find_entities
from gaugeworks.llm.surrogates import (
    PERMUTED_KINDS,
    draw_surrogate,
    match_mention_format,
)
from gaugeworks.operators.joins import SaltedGroups, lookup_join
from gaugeworks.session import checkpoint

_ENTITY_KEYS = ["kind", "value"]
_MENTIONS_SCHEMA = pa.schema(
    {"text_hash": pa.int64(), "kind": pa.string(), "value": pa.string()}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "surrogates": pa.list_(_SPAN_TYPE)}
)


def pseudonymize_pii(
    docs: DataFrame, key: bytes, spans: str | None = None, length: str | None = None
) -> DataFrame:
    """Replace every name, address, number and credential in ``text`` with a surrogate.

    All mentions of an entity get the same surrogate across documents, regardless of case or
    separators, and distinct entities get distinct surrogates. No surrogate matches a real value of
    the same kind in the corpus, except that given names are permuted within their script and
    gender, and dates of birth within their year.

    Texts without entities, including null and empty ones, are unchanged, as are all other columns.
    Document ids are not used. Entities are stored in the checkpoint directory while the job runs.

    Args:
        docs: Input documents.
        key: Secret key used to generate surrogates.
        spans: Name of a column to add or replace, holding the ``kind``, ``start`` and ``end`` of
            each surrogate in the rewritten text.
        length: Name of a character count column to update when a text changes.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text_hash = xxhash64("text").alias("text_hash")
    texts = docs.select(text_hash, sanitized_text())
    mentions = checkpoint(
        texts.mapInArrow(_extract_mentions, from_arrow_schema(_MENTIONS_SCHEMA))
    )
    entity_groups = SaltedGroups(mentions, _ENTITY_KEYS, ["text_hash"])
    exceptions = (
        entity_groups.join_back(
            _resolve_surrogate_collisions(entity_groups.totals(), key)
        )
        .groupBy("text_hash")
        .agg(collect_set(struct(*_ENTITY_KEYS, "attempt")).alias("exceptions"))
    )

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_text_udf(texts: pa.Array, exceptions: pa.Array) -> pa.Array:
        return pa.array(
            map(
                partial(_rewrite_text, key), iter_values(texts), iter_values(exceptions)
            ),
            _REWRITE_RESULT_TYPE,
        )

    partition_id = spark_partition_id().alias("origin")
    rows = docs.select(text_hash, struct("*").alias("row"), partition_id)
    joined = lookup_join(rows, exceptions, ["text_hash"], ["origin"], "left")
    rewritten = rewrite_text_udf(make_valid_utf8("row.text"), "exceptions")
    result_columns = {"text": coalesce(rewritten["text"], "row.text")}
    if spans:
        result_columns[spans] = rewritten["surrogates"]
    if length in docs.columns:
        new_length = F.length(rewritten["text"]).cast(docs.schema[length].dataType)
        result_columns[length] = coalesce(new_length, col("row")[length])
    return joined.select(unpack_row_with_results(docs.columns, result_columns))


def _resolve_surrogate_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return entities whose first surrogate collides, with the ``attempt`` that resolves each.

    If several entities generate the same unused surrogate, it is assigned to the smallest value.
    Surrogates get longer once a format's value space is exhausted, so the loop terminates.
    """
    pending = checkpoint(entities.where(~col("kind").isin(PERMUTED_KINDS)))
    reserved_values = pending.select("kind", col("value").alias("surrogate"))
    retried_entities = pending.limit(0).withColumn("attempt", lit(0))
    for attempt in count():
        assignments = checkpoint(
            pending.select(*_ENTITY_KEYS, _build_surrogate_column(key, attempt))
            .join(reserved_values, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        if attempt:
            resolved = pending.join(assignments, _ENTITY_KEYS, "left_semi")
            retried_entities = retried_entities.unionByName(
                resolved.withColumn("attempt", lit(attempt))
            )
        reserved_values = reserved_values.unionByName(assignments.drop("value"))
        pending = checkpoint(pending.join(assignments, _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return retried_entities


def _build_surrogate_column(key: bytes, attempt: int) -> Column:
    @arrow_udf("string")
    def draw_surrogate_udf(kinds: pa.Array, values: pa.Array) -> pa.Array:
        draw = partial(draw_surrogate, key, attempt=attempt)
        return pa.array(map(draw, iter_values(kinds), iter_values(values)), pa.string())

    return draw_surrogate_udf(*_ENTITY_KEYS).alias("surrogate")


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unique_mentions = dict.fromkeys(
            (text_hash, entity.kind, entity.value)
            for text_hash, text in zip(
                iter_values(batch["text_hash"]), iter_values(batch["text"])
            )
            for entity in find_entities(text)
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(unique_mentions), pa.struct(_MENTIONS_SCHEMA))
        )


def _rewrite_text(key: bytes, text: str | None, exceptions: list[dict] | None) -> tuple:
    """Return the rewritten text (None if there is nothing to replace) and its surrogate spans."""
    attempt_by_entity = {
        (row["kind"], row["value"]): row["attempt"] for row in exceptions or []
    }
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for kind, value, start, end in find_entities(text or ""):
        raw_surrogate = draw_surrogate(
            key, kind, value, attempt_by_entity.get((kind, value), 0)
        )
        surrogate = match_mention_format(text[start:end], kind, raw_surrogate)
        parts += text[input_offset:start], surrogate
        output_offset += start - input_offset + len(surrogate)
        spans.append((kind, output_offset - len(surrogate), output_offset))
        input_offset = end
    return "".join([*parts, text[input_offset:]]) if spans else None, spans
