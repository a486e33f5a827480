"""Test that archives are standard WARC files and captures contain each record exactly once."""

import base64
import gzip
import hashlib
import random

import pytest

from gaugeworks.llm import queries, warc
from gaugeworks.llm.warc_format import parse_records
from gaugeworks.operators import joins
from tests.llm.corpus import make_clean_text, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string, content string, original string"
# The pages, records and corrupt bytes below are synthetic test data.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\0é😀"
)
ROWS = [
    (3, "http://a.example/3", "same"),
    (1, "http://a.example/1", "same"),
    (None, None, "same"),
    (4, "http://a.example/é x\r\nWARC-Type: forged", None),
    (5, "", ""),
    (6, "http://a.example/6", FORGED_WARC_RECORD),
    (6, "http://a.example/6", FORGED_WARC_RECORD),
    (7, "http://a.example/7", make_clean_text(7, 100_000)),
]


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    lines = [
        f"WARC-Type: {record_type}",
        *([f"warc-record-id: <{record_id}>"] if record_id else []),
    ]
    lines += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    header = "\r\n".join(["WARC/1.0", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "x", "y") for row in rows], PAGES_SCHEMA
    ).coalesce(2)


@pytest.mark.parametrize(
    "rows, broadcast_limit", [(ROWS, 2**20), (ROWS, -1), ([], 2**20)]
)
def test_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, monkeypatch, rows, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = {3: 1, None: 1, 5: 4}
    assert to_sorted_tuples(
        queries.run_archive_round_trip(spark, str(tmp_path)).drop("url")
    ) == to_sorted_tuples(
        make_index_row(page_id, html, original_ids.get(page_id))
        for page_id, _, html in rows
    )


def test_archives_are_standard_gzip_and_captures_contain_full_transactions(
    spark, tmp_path
):
    archive_dir = f"{tmp_path}/archives"
    warc.write_archives(
        make_pages_df(spark, ROWS[:6]),
        archive_dir,
        min_revisit_bytes=1,
        pages_per_file=2,
    )
    archives = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("archives/*.warc.gz")
    ]
    assert len(archives) >= 3
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in archives
    )
    actual = {}
    for capture in warc.assemble_captures(
        warc.read_records(spark, archive_dir)
    ).collect():
        (request,), (response,), (metadata,) = (
            capture.requests,
            capture.responses,
            capture.metadata,
        )
        assert (
            request.start_line.startswith("GET /")
            and response.start_line == "HTTP/1.1 200 OK"
        )
        actual[metadata.fields.get("page-id")] = response.record_type, response.payload
    assert actual == {
        "1": ("response", b"same"),
        "3": ("revisit", b""),
        None: ("revisit", b""),
        "4": ("response", b""),
        "5": ("response", b""),
        "6": ("response", FORGED_WARC_RECORD.encode()),
    }


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    records_a = [
        make_warc_record("warcinfo", "w"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "q2", "z"),
    ]
    records_a += [
        make_warc_record("response", "r2"),
        make_warc_record("request", "lone", "gone"),
        make_warc_record("resource", ""),
    ]
    records_b = [
        make_warc_record("response", "r1", "q1"),
        make_warc_record("metadata", "m1", "r1"),
    ]
    records_b += [
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m3", "m2", "m3"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    ids = [
        [" ".join(str(r.record_id).strip("<>") for r in records) for records in c[2:]]
        for c in captures
    ]
    assert sorted(ids) == [
        ["", "", "", "w"],
        ["", "lone", "", ""],
        ["None", "", "", ""],
        ["r1", "q1", "m1", ""],
        ["r2", "q2", "m2 m3", ""],
    ]


@pytest.mark.parametrize("distinct_ids", [300, 1])
def test_splits_oversized_capture_across_rows(spark, tmp_path, distinct_ids):
    metadata_records = [
        make_warc_record("metadata", f"m{n % distinct_ids}", "a") for n in range(300)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([make_warc_record("response", "a"), *metadata_records])
    )
    rows = warc.assemble_captures(warc.read_records(spark, str(tmp_path)), 50).collect()
    assert {row.capture_id for row in rows} == {"<a>"}
    sizes = [len(row.metadata) for row in rows]
    assert sum(sizes) == 300 and max(sizes) == 50


def test_parser_reports_corrupt_records_and_continues():
    record = make_warc_record("resource", "a", block=b"body")
    compressed = gzip.compress(record)
    corrupt = compressed[:20] + b"\xff" * 9 + compressed[29:]
    for archive in (
        compressed + corrupt + compressed + compressed[:30],
        record + record.replace(b"Length: 4", b"Length: x") + record + record[:-7],
    ):
        record_types = [parsed.record_type for parsed in parse_records(archive)]
        assert record_types == ["resource", "damaged", "resource", "damaged"]


def test_streaming_reader_matches_whole_file_reader(spark, tmp_path):
    nested = make_warc_record("resource", "inner", block=bytes(range(256))) * 3
    blocks = [
        b"",
        nested,
        b"\nWARC/1.",
        b"\n\nWARC/\n",
        random.Random(1).randbytes(3 * 2**20),
    ]
    records = [
        make_warc_record("resource", f"r{n}", block=block)
        for n, block in enumerate(blocks)
    ]
    records += [
        make_warc_record("resource", f"s{n}", block=b"x" * (n % 97) + nested)
        for n in range(3000)
    ]
    malformed = [records[0].replace(b"Length: 0", b"Length: x"), records[0]]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "odd.warc.gz").write_bytes(
        gzip.compress(b"".join([*malformed, records[3][:-6]]))
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    streamed_df = warc.stream_records(spark, str(tmp_path))
    assert to_sorted_tuples(streamed_df) == to_sorted_tuples(
        warc.read_records(spark, str(tmp_path))
    )
    assert dict(streamed_df.groupBy("record_type").count().collect()) == {
        "resource": 2 * len(records) + 1,
        "damaged": 2,
    }
