"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's hashed bag of tokens is projected to a few dimensions, and the Hilbert index of the
projection is used as its sort key. Documents are concatenated in that order and split into
fixed-length sequences, so similar texts share a sequence and only the last sequence needs padding.

The range sort shuffles only keys and lengths. Tokens are shuffled once, to join with their offsets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from gaugeworks.llm.batches import (
    get_binary_buffers,
    build_binary_array,
    offsets,
    concat_ranges,
    slice_batches,
)
from gaugeworks.llm.documents import doc_id, text_bytes
from gaugeworks.llm.hilbert import hilbert_keys
from gaugeworks.llm.token_ids import TextEncoder, is_word_separable
from gaugeworks.session import checkpoint

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
HASH_BITS = 14
DIMENSIONS = 4

_GRID_BITS = 60 // DIMENSIONS
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)
_BATCH_BYTES = 2**19
_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and assign each token to one sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only ``end_id``, and a long text spans multiple sequences. Ties on the Hilbert key are broken by
    document id, so the sort can spread even a large group of duplicates across partitions.

    Returns:
        One row per segment: ``doc_id``, its ``start`` in the document, ``length``, ``ids`` as
        little-endian 32-bit integers, ``doc_tokens``, ``sequence_id``, its ``offset`` in that
        sequence, and the document's ``curve_key``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    storage_dtype = "<u2" if max_token_id <= 0xFFFF else "<u4"
    encoder_config = {
        "definition": tokenizer_json,
        "word_wise": is_word_separable(tokenizer_json),
    }
    broadcast_config = docs.sparkSession.sparkContext.broadcast(encoder_config)
    tokenize = partial(_tokenize_batches, broadcast_config, end_id, storage_dtype)
    tokens = checkpoint(
        docs.select(doc_id(), text_bytes())
        .mapInArrow(
            tokenize, "doc_id long, curve_key long, doc_tokens long, ids binary"
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    tokens_with_offsets = tokens.join(_compute_token_offsets(tokens), "serial")
    return tokens_with_offsets.mapInArrow(
        partial(_split_at_sequence_boundaries, sequence_tokens, storage_dtype),
        _SEGMENTS_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences, padding each unless its length is a power of two.

    Returns:
        ``sequence_id``, its ``ids`` as little-endian 32-bit integers, ``n_tokens`` excluding
        padding, and the ``piece_offsets`` at which the attention mask should reset.
    """
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    ids_hex = array_join(transform("pieces", lambda segment: F.hex(segment["ids"])), "")
    return sequences.select(
        "sequence_id",
        unhex(concat(ids_hex, padding)).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
    )


def compute_document_hilbert_keys(
    token_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's Hilbert key, given flattened token ids and per-document lengths."""
    n_docs = len(lengths)
    token_hashes = (token_ids * _FIBONACCI_MULTIPLIER) >> (32 - HASH_BITS)
    key_dtype = np.min_scalar_type(n_docs << HASH_BITS)
    doc_prefixes = np.repeat(np.arange(n_docs, dtype=key_dtype) << HASH_BITS, lengths)
    packed_keys, frequencies = np.unique(
        doc_prefixes | token_hashes, return_counts=True
    )
    doc_idx, feature_idx = np.divmod(packed_keys.astype(np.intp), 2**HASH_BITS)
    # Square roots of relative frequencies form a unit vector that common words don't dominate.
    weights = np.sqrt(frequencies / lengths[doc_idx])
    projection = np.random.default_rng(0).standard_normal((DIMENSIONS, 2**HASH_BITS))
    coordinates = [
        np.bincount(doc_idx, weights * axis[feature_idx], n_docs) for axis in projection
    ]
    grid_cells = (
        (np.tanh(np.column_stack(coordinates) / 2) + 1) / 2 * (2**_GRID_BITS - 1)
    )
    return hilbert_keys(grid_cells, _GRID_BITS)


def _tokenize_batches(
    broadcast_config: Broadcast,
    end_id: int,
    storage_dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    if "encoder" not in broadcast_config.value:
        broadcast_config.value["encoder"] = TextEncoder(**broadcast_config.value)
    encoder = broadcast_config.value["encoder"]
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        lengths = np.diff(doc_offsets)
        terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            storage_dtype
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": compute_document_hilbert_keys(token_ids, lengths),
                "doc_tokens": lengths + 1,
                "ids": build_binary_array(terminated_ids, offsets(lengths + 1)),
            }
        )


def _compute_token_offsets(tokens: DataFrame) -> DataFrame:
    """Return each ``serial`` with its global token offset in Hilbert order, as ``position``.

    The sorted range partitions are checkpointed so that the per-partition totals and the running
    sums within each partition use the same boundaries, even if tasks are retried.
    """
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "serial"]
    sorted_lengths = checkpoint(
        tokens.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("serial", "doc_tokens", spark_partition_id().alias("range"))
    )
    partition_totals = dict(
        sorted(sorted_lengths.groupBy("range").sum("doc_tokens").collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    return sorted_lengths.mapInArrow(
        partial(_compute_prefix_sums, partition_offsets), "serial long, position long"
    )


def _compute_prefix_sums(
    partition_offsets: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        prefix_sums = running_total + offsets(batch["doc_tokens"].to_numpy())
        running_total = prefix_sums[-1]
        position = partition_offsets[batch["range"][0].as_py()] + prefix_sums[:-1]
        yield pa.record_batch({"serial": batch["serial"], "position": position})


def _split_at_sequence_boundaries(
    size: int, storage_dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments wherever the token stream crosses a multiple of ``size``."""
    for batch in slice_batches(batches, "ids"):
        doc_start = batch["position"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        n_segments = (doc_start + doc_tokens - 1) // size - doc_start // size + 1
        row_idx = np.repeat(np.arange(len(batch)), n_segments)
        sequence_id = concat_ranges(doc_start // size, n_segments)
        start = np.maximum(doc_start[row_idx], sequence_id * size)
        length = (
            np.minimum((doc_start + doc_tokens)[row_idx], (sequence_id + 1) * size)
            - start
        )
        token_ids = (
            get_binary_buffers(batch["ids"])[0].view(storage_dtype).astype("<u4")
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": start - doc_start[row_idx],
                "length": length,
                "ids": build_binary_array(token_ids, offsets(length)),
                "doc_tokens": doc_tokens[row_idx],
                "sequence_id": sequence_id,
                "offset": start - sequence_id * size,
                "curve_key": batch["curve_key"].take(row_idx),
            }
        )
