"""Test that sequence packing preserves token IDs and keeps similar documents adjacent."""

import random
import zlib
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeworks.llm import queries, tables
from gaugeworks.llm.hilbert import hilbert_keys
from gaugeworks.llm.packing import assemble_sequences, pack_documents
from gaugeworks.llm.token_ids import TextEncoder, is_word_separable
from gaugeworks.session import setting
from tests.llm.corpus import (
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)

PACKING_VOCABULARY = queries.PACKING_VOCABULARY


def encode_with_eos(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(tables.get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [(row[0], [*encoding.ids, 2]) for row, encoding in zip(rows, encodings)]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_packs_documents_contiguously(spark, name):
    rows = make_edge_case_rows() + [
        (100 + n, make_clean_text(n % 20, 30)) for n in range(60)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        packed_df = pack_documents(
            table(spark, rows), tables.get_tokenizer_path(name), 500
        )
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    position = 0
    documents = []
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 500)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 500 - segment.offset
        )
        if segment.start == 0:
            documents.append((segment.doc_id, [], segment.doc_tokens))
        assert segment.start == len(documents[-1][1])
        documents[-1][1].extend(unpack_token_ids(segment.ids))
        position += segment.length
    expected = [(doc_id, ids, len(ids)) for doc_id, ids in encode_with_eos(name, rows)]
    assert to_sorted_tuples(documents) == to_sorted_tuples(expected)
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(segments))


@pytest.mark.parametrize("cache_bits", [4, 20])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, cache_bits):
    monkeypatch.setattr("gaugeworks.llm.token_ids.CACHE_BITS", cache_bits)
    monkeypatch.setattr("gaugeworks.llm.token_ids.CACHED_IDS", 2**cache_bits)
    tokenizer_json = Path(tables.get_tokenizer_path(PACKING_VOCABULARY)).read_text()
    assert is_word_separable(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, True)
    rng = random.Random(1)
    parts = [*map(chr, range(256)), *"aJÉß÷  ..,,\n'" * 15]
    parts += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\u030c",
        "'s",
        "Σ",
        "abcdefghijklmn",
    ] * 4
    rows = [(n, "".join(rng.choices(parts, k=n % 15))) for n in range(5000)]
    expected = encode_with_eos(PACKING_VOCABULARY, rows)
    for batch in [rows[:1], *(rows[n : n + 500] for n in range(0, 5000, 250))]:
        ids, offsets = encoder.encode(
            pa.array([text for _, text in batch], pa.binary())
        )
        encoded = [[*ids[start:stop], 2] for start, stop in pairwise(offsets)]
        assert encoded == [
            token_ids for _, token_ids in expected[batch[0][0] : batch[-1][0] + 1]
        ]


def test_adjacent_documents_mostly_share_a_topic(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=4)) for _ in range(125)]
    topics = [words[start::5] for start in range(5)]
    rows = [(n, " ".join(rng.choices(topics[n % 5], k=150))) for n in range(200)]
    packed_df = pack_documents(
        table(spark, rows), tables.get_tokenizer_path(PACKING_VOCABULARY)
    )
    first_segments_df = packed_df.filter("start = 0").sort("sequence_id", "offset")
    topic_ids = [row.doc_id % 5 for row in first_segments_df.collect()]
    assert np.mean([prev == curr for prev, curr in pairwise(topic_ids)]) > 0.8


@pytest.mark.parametrize("texts, sizes", [(0, []), (11, [8, 8]), (12, [8, 4])])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, texts, sizes):
    packed_df = pack_documents(
        table(spark, [(1, "")] * texts),
        tables.get_tokenizer_path(PACKING_VOCABULARY),
        8,
    )
    sequences = (
        assemble_sequences(packed_df, 8, pad_id=777).orderBy("sequence_id").collect()
    )
    assert [len(unpack_token_ids(row.ids)) for row in sequences] == sizes
    token_ids = [token for row in sequences for token in unpack_token_ids(row.ids)]
    assert token_ids == [2] * texts + [777] * (sum(sizes) - texts)


def test_manifest_checksums_match_tokenizer_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = tables.read_documents(spark, data_dir).select("doc_id", "text").collect()
    ids_by_doc = dict(encode_with_eos(PACKING_VOCABULARY, rows))
    segments = queries.build_packing_manifest(spark, data_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        expected_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
        assert segment.offset + segment.length <= 4096
