"""Compare distributed BPE encoding of distinct words with tiktoken on full texts."""

import base64
import hashlib
from pathlib import Path

import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from gaugeworks.llm import queries, tables
from gaugeworks.llm.byte_bpe import ByteBpe
from gaugeworks.llm.pre_tokens import SPLIT_PATTERN
from tests.llm.corpus import (
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)


def load_tiktoken_encoding(name):
    lines = map(
        bytes.split, Path(tables.get_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name, block_bytes",
    [("byte_bpe_50k.tiktoken", 2**20), ("byte_bpe_multi_50k.tiktoken", 1)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, block_bytes):
    multiscript_text = "".join(f"a{chr(code)} {chr(code)}1" for code in range(0x800))
    rows = [
        *make_edge_case_rows(),
        (12, multiscript_text),
        (13, "we'll  see \n\n  THEY'RE   "),
        (14, make_clean_text(14)),
    ]
    tokenizer = ByteBpe(spark, tables.get_tokenizer_path(name))
    reference = load_tiktoken_encoding(name)
    encoded_df = tokenizer.encode(table(spark, rows).repartition(4), block_bytes)
    assert to_sorted_tuples(
        encoded_df.select("*", tokenizer.decode(col("ids")))
    ) == to_sorted_tuples(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters(spark):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    # After a letter or digit, "'s" is one pre-token; otherwise the apostrophe attaches to the
    # preceding character.
    rows = [
        (n, "'s ".join(assigned_chars[n : n + 500]))
        for n in range(0, len(assigned_chars), 500)
    ]
    tokenizer = ByteBpe(spark, tables.get_tokenizer_path(queries.BYTE_VOCABULARY))
    actual = dict(tokenizer.encode(table(spark, rows)).collect())
    reference_encode = load_tiktoken_encoding(queries.BYTE_VOCABULARY).encode_ordinary
    assert [
        doc_id for doc_id, text in rows if actual[doc_id] != reference_encode(text)
    ] == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, rows):
    tokenizer = ByteBpe(spark, tables.get_tokenizer_path(queries.BYTE_VOCABULARY))
    assert to_sorted_tuples(tokenizer.encode(table(spark, rows))) == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_unknown_token_ids_decode_to_null(spark):
    tokenizer = ByteBpe(spark, tables.get_tokenizer_path(queries.BYTE_VOCABULARY))
    rows = zip([[64, 65], [], None, [64, -1], [10**6], [None]])
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids_df.coalesce(1).select(tokenizer.decode(col("ids"))).collect()
    assert [row[0] for row in decoded] == [b"ab", b"", None, None, None, None]


def test_round_trip_query_returns_token_and_text_digests(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference = load_tiktoken_encoding(queries.BYTE_VOCABULARY)
    expected = []
    for row in tables.read_documents(spark, data_dir).collect():
        ids = reference.encode_ordinary(row.text)
        texts = " ".join(map(str, ids)), row.text
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row.doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        queries.run_bpe_round_trip(spark, data_dir)
    ) == to_sorted_tuples(expected)
