"""Deduplicate passages using a sliding window of consecutive sentences.

Each span of three sentences is hashed to 128 bits. One shuffle groups equal hashes across the
corpus to find each span's first occurrence, and sentences covered by any later occurrence are
removed. Each batch is deduplicated locally first and emits each hash only once, so very frequent
passages don't cause partition skew.

A fixed sentence count handles very short and very long sentences poorly. A span is therefore
extended until it has ``min_words``, a sentence longer than ``long_words`` is split into chunks
counted from its end, and a pair of sentences with more than ``long_words`` words also forms a span.
This detects any duplicate passage longer than twice ``long_words`` that ends on a sentence
boundary, regardless of where it starts.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    make_valid_utf8,
    rank,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeworks.llm.batches import iter_values, slice_batches
from gaugeworks.llm.documents import doc_id, unpack_row_with_results, sanitized_text
from gaugeworks.operators.joins import salted_join

_SENTENCE_END_RE = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*+\s+)"""
)
_WORD_RE = re.compile(r"\S+")
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SPANS_SCHEMA = (
    "doc_id long, text_hash long, digest binary, start int, stop int, is_repeat boolean"
)
_BATCH_BYTES = 16 * 2**20


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings; see the module docstring for details."""

    sentences: int = 3
    min_words: int = 12
    long_words: int = 25

    def split(self, text: str) -> list[str]:
        """Split text after sentence-ending punctuation and newlines, keeping trailing whitespace."""
        text = text.lstrip()
        sentence_ends = [match.end() for match in _SENTENCE_END_RE.finditer(text)]
        sentences = []
        for start, end in pairwise([0, *sentence_ends, len(text)]):
            sentence = text[start:end]
            if (
                len(sentence) > 2 * self.long_words
                and len(sentence.split()) > self.long_words
            ):
                word_offsets = [word.start() for word in _WORD_RE.finditer(sentence)]
                split_offsets = word_offsets[-self.long_words : 0 : -self.long_words]
                sentences += [
                    sentence[a:b]
                    for a, b in pairwise([0, *reversed(split_offsets), None])
                ]
            elif sentence:
                sentences.append(sentence)
        return sentences

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield each span's whitespace-normalized text and its start and stop sentence indices."""
        normalized = [" ".join(sentence.split()) for sentence in self.split(text)]
        cumulative_words = [
            0,
            *accumulate(sentence.count(" ") + 1 for sentence in normalized),
        ]
        for start in range(len(normalized)):
            stop = max(
                start + self.sentences,
                bisect_left(cumulative_words, cumulative_words[start] + self.min_words),
            )
            if stop <= len(normalized):
                yield " ".join(normalized[start:stop]), start, stop
            pair_stop = start + 2
            if (
                pair_stop < min(stop, len(cumulative_words))
                and cumulative_words[pair_stop] - cumulative_words[start]
                > self.long_words
            ):
                yield " ".join(normalized[start:pair_stop]), start, pair_stop


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences covered by a span that occurs earlier in the same or another document.

    Documents are ordered by id with nulls last, then by text hash. Rows with the same id and text
    are treated as one document and get the same result. Matching is case-sensitive and normalizes
    whitespace. Null texts stay null, and a fully duplicated text becomes empty.

    Returns:
        Every input row with its deduplicated ``text``, plus ``n_removed_sentences`` and
        ``n_removed_chars``, which overwrite any existing columns with those names.
    """
    key_columns = [doc_id(), xxhash64(sanitized_text()).alias("text_hash")]
    spans = docs.select(*key_columns, sanitized_text()).mapInArrow(
        partial(_hash_spans, rule), _SPANS_SCHEMA
    )
    digest_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "start"
    )
    removals = (
        spans.withColumn("occurrence", rank().over(digest_window))
        .filter(col("is_repeat") | (col("occurrence") > 1))
        .select(
            *_DOCUMENT_KEYS,
            explode(sequence("start", col("stop") - 1)).alias("sentence")
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set("sentence").alias("gone"))
        .select(
            *_DOCUMENT_KEYS,
            size("gone").alias("count"),
            _run_boundaries("gone").alias("edges")
        )
    )

    @arrow_udf("string")
    def remove_sentences_udf(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return pa.array(
            map(
                partial(_remove_sentences, rule), iter_values(texts), iter_values(edges)
            ),
            pa.string(),
        )

    # Duplicate rows differ only by source partition, so use the partition id as the salt.
    rows = docs.select(
        *key_columns, struct("*").alias("row"), spark_partition_id().alias("origin")
    )
    joined = salted_join(rows, removals, _DOCUMENT_KEYS, ["origin"], "left")
    affected_text = when(col("edges").isNotNull(), make_valid_utf8("row.text"))
    text = coalesce(remove_sentences_udf(affected_text, "edges"), "row.text")
    result_columns = {
        "text": text,
        "n_removed_sentences": coalesce("count", lit(0)).cast("long"),
        "n_removed_chars": coalesce(length(affected_text) - length(text), lit(0)).cast(
            "long"
        ),
    }
    return joined.select(unpack_row_with_results(docs.columns, result_columns))


def _run_boundaries(indices_col: str) -> Column:
    """Encode runs of consecutive indices as start/stop boundaries to reduce data transfer."""
    next_indices = transform(indices_col, lambda idx: idx + 1)
    starts = array_except(indices_col, next_indices)
    stops = array_except(next_indices, indices_col)
    return sort_array(concat(starts, stops))


def _hash_spans(
    rule: SpanConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash spans in document order. In-batch duplicates use the document key as the shuffle key."""
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        batch = batch.sort_by([(key, "ascending") for key in _DOCUMENT_KEYS])
        doc_keys = list(zip(*(batch[key].to_pylist() for key in _DOCUMENT_KEYS)))
        seen, digests, span_metadata = set(), [], []
        for row_idx, text in enumerate(iter_values(batch["text"])):
            if row_idx and doc_keys[row_idx] == doc_keys[row_idx - 1]:
                continue
            doc_shuffle_key = repr(doc_keys[row_idx]).encode()
            for span_text, start, stop in rule.spans(text):
                digest = xxhash.xxh3_128_digest(span_text.encode())
                is_repeat = digest in seen
                seen.add(digest)
                digests.append(doc_shuffle_key if is_repeat else digest)
                span_metadata += row_idx, start, stop, is_repeat
        row_indices, starts, stops, repeat_flags = (
            np.array(span_metadata, np.int32).reshape(-1, 4).T
        )
        yield pa.record_batch(
            {key: batch[key].take(row_indices) for key in _DOCUMENT_KEYS}
            | {"digest": pa.array(digests, pa.binary()), "start": starts, "stop": stops}
            | {"is_repeat": repeat_flags > 0}
        )


def _remove_sentences(
    rule: SpanConfig, text: str | None, edges: list[int] | None
) -> str | None:
    if text is None:
        return None
    sentences = rule.split(text)
    ranges = list(pairwise([0, *edges, None]))
    remaining_text = "".join(
        sentence for start, stop in ranges[::2] for sentence in sentences[start:stop]
    )
    return remaining_text and text[: len(text) - len(text.lstrip())] + remaining_text
