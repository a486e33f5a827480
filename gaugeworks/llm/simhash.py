"""Near-duplicate detection using SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index keeps a posting list per (position, byte value), counts the lists each pair shares, and
verifies the Hamming distance of the candidate pairs that reach that minimum.

A global posting list would hold 1/256 of the corpus, so the index is sharded on a few bytes, with
enough layouts that every near-duplicate pair shares a shard. Large shards are split on additional
bytes, also without losing recall. Identical fingerprints are deduplicated first, and each task
emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from gaugeworks.llm.batches import iter_values, concat_ranges, chunk_by_size
from gaugeworks.llm.documents import (
    document_key,
    select_rows_by_key,
    text_bytes,
    sanitized_text,
)
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import SaltedGroups
from gaugeworks.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shards with more fingerprints than this are split. Each sub-shard holds at most 256 ** distance.
LARGE_SHARD_THRESHOLD = 256

_SEED = 42
_FINGERPRINT_BYTES = 8
_ROWS_PER_CHUNK = 2**16
_PAIRS_PER_CHUNK = 2**20


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles, after ASCII
    lowercasing. A text shorter than one shingle is a single shingle; one with no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text, shingle_words) for text in iter_values(texts)), pa.int64()
        )

    return simhash(text_bytes())


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Texts are never truncated. Null and blank texts have fingerprint zero and are linked like any
    other. Duplicate rows are preserved, and null ids rank last within their component.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the
        component), the row's ``document`` key and ``leader`` (the canonical document's key).
    """
    fingerprints = checkpoint(
        docs.select(
            document_key(sanitized_text()), fingerprint(shingle_words).alias("node")
        )
    )
    by_fingerprint = SaltedGroups(fingerprints, ["node"], ["document"])
    nodes = checkpoint(by_fingerprint.totals(F.min("document").alias("first")))
    parents = connected_components(
        build_similarity_edges(nodes.select("node"), max_distance), []
    )
    with_root = nodes.join(parents, "node", "left").withColumn(
        "parent", coalesce("parent", "node")
    )
    by_component = SaltedGroups(with_root, ["parent"], ["node"])
    with_leader = by_component.join_back(
        by_component.totals(F.min("first").alias("leader"))
    )
    return by_fingerprint.join_back(with_leader).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "document",
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the leader, per ``find_near_duplicates`` group, with all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    leaders = groups.filter(col("document") == col("leader")).select("document")
    return select_rows_by_key(docs, document_key(sanitized_text()), leaders)


def build_similarity_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    split_threshold: int = LARGE_SHARD_THRESHOLD,
) -> DataFrame:
    """Build edges that connect all distinct fingerprints (``node``) within ``max_distance`` bits.

    Returns:
        Edges from ``node`` to a smaller ``parent``.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            "bytes keep the shards small only for distances of 0 to 3 bits"
        )
    layouts = [
        struct(
            _byte_mask(shard_key).alias("mask"),
            array(*map(_byte_mask, subshard_keys)).alias("finer_masks"),
        )
        for shard_key, subshard_keys in _shard_layouts(max_distance).items()
    ]
    shard = col("node").bitwiseAND(col("mask"))
    with_shard = nodes.select("node", inline(array(*layouts))).withColumn(
        "shard", shard
    )
    by_shard = SaltedGroups(with_shard, ["mask", "shard"], ["node"])
    candidates = by_shard.join_back(
        by_shard.totals(count("*").alias("size")).filter(col("size") > 1)
    )
    masks = when(col("size") > split_threshold, col("finer_masks")).otherwise(
        array("mask")
    )
    shards = (
        candidates.select("node", explode(masks).alias("mask"))
        .groupBy("mask", shard)
        .agg(collect_list("node").alias("nodes"))
        .filter(size("nodes") > 1)
        .select("mask", "nodes")
    )
    return shards.mapInArrow(
        partial(_build_shard_edges, max_distance), "node long, parent long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _ROWS_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _ROWS_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _shard_layouts(max_distance: int) -> dict[tuple[int, ...], list[tuple[int, ...]]]:
    """Map the byte positions of each shard key to those of the keys used to split a large shard.

    Positions are divided into ``max_distance + 2`` bands, so a near-duplicate pair matches on at
    least two. Each possible set of matching positions is assigned to one pair of bands it contains.
    """
    bands = [
        range(start, _FINGERPRINT_BYTES, max_distance + 2)
        for start in range(max_distance + 2)
    ]
    keys = [(*left, *right) for left, right in combinations(bands, 2)]
    layouts = {}
    for matching in combinations(
        range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
    ):
        key = next(key for key in keys if set(key) <= set(matching))
        layouts.setdefault(key, []).append(matching)
    return layouts


def _byte_mask(positions: tuple[int, ...]) -> Column:
    mask = bytes(
        0xFF * (position in positions) for position in range(_FINGERPRINT_BYTES)
    )
    return lit(int.from_bytes(mask, "little", signed=True)).cast("long")


def _build_shard_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.list_value_length(batch["nodes"]).to_numpy(), _ROWS_PER_CHUNK
        ):
            shards = batch.slice(start, stop - start)
            fingerprints = shards["nodes"].flatten().to_numpy()
            shard_ids = np.repeat(
                np.arange(len(shards)), pc.list_value_length(shards["nodes"])
            )
            masks = shards["mask"].to_numpy()[shard_ids]
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_candidate_pairs(
                fingerprints, shard_ids, masks, _FINGERPRINT_BYTES - max_distance
            ):
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                is_match = distances <= max_distance
                roots = _union_components(
                    roots, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
            )


def _find_candidate_pairs(
    fingerprints: np.ndarray, shard_ids: np.ndarray, masks: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row pairs that share a shard and match in at least ``min_matches`` bytes.

    All pairs in a shard match on its key bytes. Up to ``min_matches - 1`` of those are counted
    without scanning their posting lists, since a qualifying pair still co-occurs in another list.
    """
    n_rows = len(fingerprints)
    byte_values = (
        fingerprints.astype("<i8").view(np.uint8).reshape(n_rows, _FINGERPRINT_BYTES)
    )
    is_key_byte = (
        masks.astype("<i8").view(np.uint8).reshape(n_rows, _FINGERPRINT_BYTES) > 0
    )
    is_skipped = is_key_byte & (is_key_byte.cumsum(axis=1) < min_matches)
    known_matches = is_skipped.sum(axis=1)

    rows, positions = np.nonzero(~is_skipped)
    terms = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    postings, ranks = rows[order], np.argsort(order)
    n_following = np.searchsorted(terms[order], terms, side="right") - ranks - 1

    for start, stop in chunk_by_size(
        np.bincount(rows, n_following).astype(np.int64), _PAIRS_PER_CHUNK
    ):
        chunk = slice(*np.searchsorted(rows, [start, stop]))
        pair_keys = (
            np.repeat(rows[chunk], n_following[chunk]) * n_rows
            + postings[concat_ranges(ranks[chunk] + 1, n_following[chunk])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[match_counts + known_matches[pairs // n_rows] >= min_matches], n_rows
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the edges and return the updated roots (each component's smallest node)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
