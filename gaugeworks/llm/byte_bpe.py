"""Byte-level BPE that encodes each distinct word in the corpus only once.

Documents are processed in blocks. Each block's pre-tokens are dictionary-encoded into its distinct
words and a *layout* that maps each position to a word. The words are hash-partitioned, so one task
receives every request for a word, encodes it once and returns the token ids to each block. A second
shuffle joins the responses to the layouts, and the ids are reassembled by position.

A frequent word is therefore shuffled once per block, not once per occurrence. Each request or
response is one compressed row, since a row per word would be several times the size of the corpus.
"""

import base64
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gaugeworks.llm.batches import (
    get_binary_buffers,
    build_binary_array,
    iter_values,
    offsets,
    chunk_by_size,
    slice_batches,
)
from gaugeworks.llm.documents import doc_id, sanitized_text
from gaugeworks.llm.pre_tokens import SPLIT_PATTERN, PreTokeniser

BLOCK_BYTES = 8 * 2**20
# A task clears its word cache above this size, which costs time but does not affect results.
WORD_CACHE_SIZE = 1_000_000

_INVALID_UTF8_BYTE = b"\xff"
_DECODE_BATCH_SIZE = 2**17


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from a file with a base64 token and its rank per line."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        fields = Path(ranks_path).read_bytes().split()
        tokens = dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
        # Token bytes indexed by id, with a trailing null entry for unknown ids.
        table = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())
        self._table = spark.sparkContext.broadcast(table)
        self._splitter = PreTokeniser(pattern)
        # The dtype's maximum value is reserved as the end-of-word sentinel in serialized ids.
        self._id_type = np.dtype("<u2" if max(tokens) < 0xFFFF else "<u4")

    def encode(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, round_trip: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row, even if its id is null or repeated.

        Null and empty texts produce no ids, and special tokens are treated as ordinary text. The
        input is scanned twice rather than cached; the job fails if it changes between scans. With
        ``round_trip``, a ``decoded`` column holds the result of ``decode`` for the ids, computed
        without a second Python stage.
        """
        num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pretokenize = partial(
            _pretokenize_blocks, self._splitter, num_buckets, block_bytes
        )
        # Sort so that both scans and any task retries produce the same blocks.
        texts = docs.select(doc_id(), sanitized_text()).sortWithinPartitions(
            "doc_id", "text"
        )
        responses = (
            texts.mapInArrow(
                lambda batches: map(_build_encode_requests, pretokenize(batches)),
                "block string, bucket int, words binary",
            )
            .repartitionById(num_buckets, "bucket")
            .mapInArrow(
                partial(_encode_requested_words, self._table, self._id_type),
                "block string, bucket int, ids binary",
            )
        )
        layouts = texts.mapInArrow(
            lambda batches: map(_build_block_layout, pretokenize(batches)),
            "block string, doc_ids array<long>, lengths binary, word_at binary, bucket_of binary",
        )
        id_type, table = self._id_type, self._table

        def reassemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
            encoded = _reassemble_token_ids(layout, responses, id_type)
            if not round_trip:
                return encoded
            return encoded.append_column(
                "decoded", _decode_token_ids(encoded["ids"].chunk(0), table.value)
            )

        schema = "doc_id long, ids array<int>" + (
            ", decoded binary" if round_trip else ""
        )
        blocks = layouts.groupBy("block").cogroup(responses.groupBy("block"))
        return blocks.applyInArrow(reassemble_block, schema)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes using the broadcast vocabulary table.

        The result is null if the array is null, or contains a null or an unknown id.
        """
        table = self._table

        @arrow_udf("binary")
        def token_bytes(id_lists: pa.Array) -> pa.Array:
            return _decode_token_ids(id_lists, table.value)

        return token_bytes(ids)


class _Block(NamedTuple):
    """A block of documents with their pre-token counts and dictionary-encoded words."""

    name: str
    doc_ids: pa.Array
    lengths: np.ndarray
    word_at: np.ndarray
    words: pa.Array
    bucket_of: np.ndarray


def _pretokenize_blocks(
    splitter: PreTokeniser,
    num_buckets: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Block]:
    for block_index, batch in enumerate(slice_batches(batches, "text", block_bytes)):
        pre_tokens = splitter.split(batch["text"])
        dict_encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        words = dict_encoded.dictionary
        checksum = xxhash.xxh3_64_hexdigest(get_binary_buffers(words)[0])
        yield _Block(
            name=f"{TaskContext.get().partitionId()}-{block_index}-{checksum}",
            doc_ids=batch["doc_id"],
            lengths=np.array([len(doc_tokens) for doc_tokens in pre_tokens]),
            word_at=dict_encoded.indices.to_numpy(),
            words=words,
            bucket_of=np.fromiter(map(zlib.crc32, _to_object_array(words)), np.int64)
            % num_buckets,
        )


def _build_encode_requests(block: _Block) -> pa.RecordBatch:
    """Return one request row per bucket, containing the block's words that hash to it."""
    words = _to_object_array(
        block.words.take(np.argsort(block.bucket_of, kind="stable"))
    )
    buckets, sizes = np.unique(block.bucket_of, return_counts=True)
    compress = zstandard.ZstdCompressor().compress
    payloads = [
        compress(_INVALID_UTF8_BYTE.join(words[a:b]))
        for a, b in pairwise(offsets(sizes))
    ]
    return pa.record_batch(
        {
            "block": pa.repeat(block.name, len(buckets)),
            "bucket": buckets.astype(np.int32),
            "words": pa.array(payloads, pa.binary()),
        }
    )


def _encode_requested_words(
    table: Broadcast, id_type: np.dtype, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's distinct words and yield the token ids for each request."""
    ranks = {
        token: rank for rank, token in enumerate(_to_object_array(table.value)) if token
    }
    encode_word = tiktoken.Encoding(
        "single-word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    compress = zstandard.ZstdCompressor().compress
    sentinel = np.iinfo(id_type).max
    cache = {}

    def encode_payload(payload: bytes) -> bytes:
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        words = zstandard.decompress(payload).split(_INVALID_UTF8_BYTE)
        for word in words:
            if word not in cache:
                cache[word] = np.array(
                    [*encode_word(word.decode()), sentinel], id_type
                ).tobytes()
        return compress(b"".join(map(cache.get, words)))

    for batch in requests:
        ids = pa.array(map(encode_payload, iter_values(batch["words"])), pa.binary())
        yield batch.drop_columns("words").append_column("ids", ids)


def _build_block_layout(block: _Block) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [block.name],
            "doc_ids": pa.ListArray.from_arrays([0, len(block.doc_ids)], block.doc_ids),
            "lengths": [_compress_uint32(block.lengths)],
            "word_at": [_compress_uint32(block.word_at)],
            "bucket_of": [_compress_uint32(block.bucket_of)],
        }
    )


def _reassemble_token_ids(
    layouts: pa.Table, responses: pa.Table, id_type: np.dtype
) -> pa.Table:
    """Rebuild each document's token ids from the block layout and the encoded words."""
    if len(layouts) != 1 or len(responses) != len(
        np.unique(_decompress_uint32(layouts["bucket_of"]))
    ):
        raise RuntimeError("the documents changed between the two readings")
    payloads = map(
        zstandard.decompress, iter_values(responses.sort_by("bucket")["ids"])
    )
    stream = np.frombuffer(b"".join(payloads), id_type)
    is_sentinel = stream == np.iinfo(id_type).max
    sizes = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    ids_by_word = pa.ListArray.from_arrays(
        offsets(sizes), stream[~is_sentinel].astype(np.int32)
    )
    response_indices = np.argsort(
        np.argsort(_decompress_uint32(layouts["bucket_of"]), kind="stable")
    )
    ids_by_position = ids_by_word.take(
        response_indices[_decompress_uint32(layouts["word_at"])]
    )
    doc_offsets = ids_by_position.offsets.take(
        offsets(_decompress_uint32(layouts["lengths"]))
    )
    ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
    return pa.table({"doc_id": layouts["doc_ids"][0].values, "ids": ids})


def _decode_token_ids(id_lists: pa.Array, table: pa.Array) -> pa.Array:
    chunks = chunk_by_size(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
    )
    return pa.concat_arrays(
        [_concat_token_bytes(id_lists[start:stop], table) for start, stop in chunks]
    )


def _concat_token_bytes(id_lists: pa.Array, table: pa.Array) -> pa.Array:
    """Look up ids in the vocabulary table and concatenate the token bytes of each list."""
    unknown_id = len(table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    list_offsets = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    cumulative_nulls = offsets(tokens.is_null().to_numpy(zero_copy_only=False))
    data, byte_offsets = get_binary_buffers(tokens.fill_null(b""))
    is_decodable = pc.and_(
        id_lists.is_valid(), np.diff(cumulative_nulls[list_offsets]) == 0
    )
    return pc.if_else(
        is_decodable, build_binary_array(data, byte_offsets[list_offsets]), None
    )


def _to_object_array(words: pa.Array) -> np.ndarray:
    return words.to_numpy(zero_copy_only=False)


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress 32-bit integers after grouping their bytes by significance (byte stream split)."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(column: pa.ChunkedArray) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(column[0].as_py()), np.uint8
    ).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
