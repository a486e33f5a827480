"""Web archives: writing pages as WARC transactions, reading records, and assembling captures."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeworks.llm.batches import SLICE_BYTES, iter_values, slice_batches
from gaugeworks.llm.warc_format import (
    RECORD_START,
    Record,
    serialize_fields,
    compress_gzip_member,
    parse_chunks,
    parse_records,
    payload_digest,
    serialize_record,
)
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import SaltedGroups, lookup_join
from gaugeworks.session import checkpoint
from gaugeworks.sources.files import HadoopFileSystem

PAGES_PER_FILE = 5_000
GZIP_LEVEL = 3
# Captures with more records than this (e.g. from a heavily reused id) are split across rows.
RECORDS_PER_ROW = 1_200

_RESPONSE_TYPES = ["response", "revisit", "resource"]
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RENAMING_THREADS = 16
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "ordinal": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    pages_per_file: int = PAGES_PER_FILE,
) -> None:
    """Write request, response and metadata records per page to ``*.warc.gz`` in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` (nulls last, ties broken by ``url``) stores the payload and the rest become revisit
    records. Null ``html`` is written as empty and a null ``url`` as ``about:blank``. The metadata
    record holds the ``page-id``. Rows identical in all three columns produce duplicate records.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce("html", lit("")).cast("binary")
    page_key = struct(col("page_id").cast("long"), "url", lit(date), sha2(payload, 256))
    hashed_pages = pages.select(
        struct(
            col("page_id").isNull().alias("unnumbered"),
            col("page_id").cast("long").alias("page_id"),
            "url",
            md5(to_json(page_key)).alias("seed"),
        ).alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_original = lookup_join(hashed_pages, originals, ["content"], ["page"], "left")
    original = when(col("original") != col("page"), col("original")).alias("original")
    transactions = with_original.select("page", original, "payload").mapInArrow(
        partial(_serialize_pages, date), "value binary"
    )
    # The text writer leaves bytes unchanged and commits files safely on any file system. Its line
    # separator supplies the trailing zero byte of each row's last gzip member.
    transactions.select(col("value").cast("string")).write.options(
        compression="none", maxRecordsPerFile=pages_per_file
    ).text(output_dir, lineSep="\0")
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    part_files = [
        f"{output_dir}/{name}" for name in fs.names(output_dir) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(
                fs.publish, part_files, [f"{path[:-4]}.warc.gz" for path in part_files]
            )
        )


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Recursively read all ``*.warc`` and ``*.warc.gz`` files, continuing past corrupt data.

    Each task loads one whole file at a time; use ``stream_records`` for files too large for memory.

    Returns:
        One row per record with its ``path``, its ``ordinal`` in that file and the ``Record``
        fields. If ``payloads`` is false, the payload is omitted but its size and digest are kept.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = _get_record_schema(payloads)
    parse = partial(_parse_files, schema)
    return files.select("path", "content").mapInArrow(parse, from_arrow_schema(schema))


def stream_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read ``*.warc.gz`` files of any size like ``read_records``, without loading whole files.

    Spark's text reader decompresses each file as a stream and leaves its bytes unchanged. Malformed
    records are reported as ``damaged``, but a corrupt gzip stream fails the job.
    """
    chunks = spark.read.text(
        input_dir,
        lineSep=RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    ).select(
        col("_metadata.file_path").alias("path"),
        col("value").cast("binary").alias("content"),
    )
    schema = _get_record_schema(payloads)
    return chunks.mapInArrow(
        partial(_parse_file_chunks, schema), from_arrow_schema(schema)
    )


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records linked by ``WARC-Concurrent-To`` into one row per capture.

    Crawlers differ in which record references which, so links are undirected, transitive and may
    span files. No record is dropped: one with no id or no links forms its own capture, and
    duplicates are preserved.

    Returns:
        ``capture_id`` (the smallest linked record id), ``part`` (null, or a file segment if the
        capture spans several rows), and the arrays ``responses`` (including revisits and
        resources), ``requests``, ``metadata`` and ``others``. Array elements have the columns of
        ``records`` and are in file order.
    """
    node = coalesce("record_id", concat_ws("#", "path", "ordinal"))
    nodes = checkpoint(records.select(node.alias("node"), struct("*").alias("record")))
    links = nodes.select("node", explode("record.concurrent_to").alias("other"))
    edges = links.where(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    with_capture_id = nodes.join(
        connected_components(edges, []), "node", "left"
    ).select(coalesce("parent", "node").alias("capture_id"), "record")
    oversized = (
        with_capture_id.groupBy("capture_id")
        .count()
        .where(col("count") > records_per_row)
    )
    segment_id = concat_ws(
        "#", "record.path", floor(col("record.ordinal") / records_per_row)
    )
    sorted_records = array_sort(
        collect_list("record"),
        lambda left, right: (_record_position(left) > _record_position(right)).cast(
            "int"
        )
        - (_record_position(left) < _record_position(right)).cast("int"),
    )
    captures = (
        lookup_join(
            with_capture_id,
            oversized,
            ["capture_id"],
            ["record.path", "record.ordinal"],
            "left",
        )
        .groupBy("capture_id", when(isnotnull("count"), segment_id).alias("part"))
        .agg(sorted_records.alias("records"))
    )
    types_by_column = {
        "responses": _RESPONSE_TYPES,
        "requests": ["request"],
        "metadata": ["metadata"],
    }
    known_types = [
        record_type for types in types_by_column.values() for record_type in types
    ]
    return captures.select(
        "capture_id",
        "part",
        *(
            _filter_records_by_type(types).alias(column)
            for column, types in types_by_column.items()
        ),
        F.filter(
            "records", lambda record: ~record["record_type"].isin(known_types)
        ).alias("others"),
    )


def extract_archived_pages(captures: DataFrame) -> DataFrame:
    """Return one row per response, resolving each revisit to its original response.

    Returns:
        ``page_id`` from the capture's metadata, ``payload_bytes`` and ``payload_digest`` of the
        stored payload, ``record_type``, ``refers_to`` (the original's ``page_id``, for revisits)
        and ``url``. If a revisit's original is missing, the columns derived from it are null.
    """
    page_ids = transform(
        "metadata", lambda record: record["fields"]["page-id"].try_cast("long")
    )
    stored_payload = struct("page_id", "payload_bytes", "payload_digest")
    pages = checkpoint(
        captures.select(
            array_min(page_ids).alias("page_id"), inline("responses")
        ).select(
            stored_payload.alias("own"),
            "record_id",
            "record_type",
            "refers_to",
            "target_uri",
        )
    )
    is_revisit = col("record_type") == "revisit"
    originals = (
        pages.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min("own").alias("source"))
    )
    revisits = SaltedGroups(pages.where(is_revisit), ["refers_to"], ["record_id"])
    resolved = revisits.join_back(
        revisits.totals().join(originals, "refers_to", "left")
    )
    return resolved.unionByName(
        pages.where(~is_revisit).withColumn("source", col("own"))
    ).select(
        "own.page_id",
        "source.payload_bytes",
        "source.payload_digest",
        "record_type",
        when(is_revisit, col("source.page_id")).alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _record_position(record: Column) -> Column:
    return struct(record["path"].alias("path"), record["ordinal"].alias("ordinal"))


def _filter_records_by_type(record_types: list[str]) -> Column:
    return F.filter("records", lambda record: record["record_type"].isin(record_types))


def _serialize_pages(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each page's gzipped records with the final byte removed.

    That byte is the high byte of the short metadata record's length, so it is always zero.
    """
    for batch in slice_batches(batches, "payload"):
        rows = [
            b"".join(
                compress_gzip_member(record, GZIP_LEVEL)
                for record in _build_page_records(date, **row)
            )[:-1]
            for row in batch.to_pylist()
        ]
        yield pa.record_batch({"value": pa.array(rows, pa.binary())})


def _build_page_records(
    date: str, page: dict, original: dict | None, payload: bytes
) -> Iterator[bytes]:
    uri, response_id = _uri(page), _record_id(page, 0)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}
    host, _, target = uri.partition("://")[2].partition("#")[0].partition("/")
    yield serialize_record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": _record_id(page, 1),
            **common_headers,
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/http; msgtype=request",
        },
        f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
    )
    revisit_headers = original and {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, 0),
        "WARC-Refers-To-Target-URI": _uri(original),
        "WARC-Refers-To-Date": date,
    }
    http_headers = serialize_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    yield serialize_record(
        {
            "WARC-Type": "revisit" if revisit_headers else "response",
            "WARC-Record-ID": response_id,
            **common_headers,
            **(revisit_headers or {}),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        },
        b"HTTP/1.1 200 OK\r\n%b\r\n%b"
        % (http_headers, b"" if revisit_headers else payload),
    )
    yield serialize_record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _record_id(page, 2),
            "WARC-Date": date,
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/warc-fields",
        },
        serialize_fields({"page-id": page["page_id"]}),
    )


def _uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARACTERS)


def _record_id(page: dict, type_index: int) -> str:
    """Derive a deterministic record id from the page, so that task retries are idempotent."""
    return f"<{uuid.UUID(page['seed'][:-1] + str(type_index), version=3).urn}>"


def _get_record_schema(payloads: bool) -> pa.Schema:
    return (
        _RECORDS_SCHEMA
        if payloads
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        yield from zip(iter_values(batch["path"]), iter_values(batch["content"]))


def _parse_files(
    schema: pa.Schema, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, archive in _iter_file_contents(files):
        yield from _to_record_batches(schema, path, parse_records(archive))


def _parse_file_chunks(
    schema: pa.Schema, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each file's chunks. Gzip is not splittable, so they arrive together and in order."""
    for path, file_chunks in groupby(_iter_file_contents(pieces), itemgetter(0)):
        yield from _to_record_batches(
            schema, path, parse_chunks(chunk for _, chunk in file_chunks)
        )


def _to_record_batches(
    schema: pa.Schema, path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    rows, batch_bytes = [], 0
    for ordinal, record in enumerate(records):
        rows.append((path, ordinal, *record)[: len(schema)])
        batch_bytes += (record.payload_bytes or 0) + len(path)
        if batch_bytes > SLICE_BYTES:
            yield to_batch(rows)
            rows, batch_bytes = [], 0
    yield to_batch(rows)
