"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Marks the start of every record after the first in a file. It can also occur inside a payload.
RECORD_START = b"\nWARC/1."

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_INFLATE_BYTES = 2**14
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LENGTH = re.compile(r"[0-9]{1,18}")


class Record(NamedTuple):
    """A parsed WARC record.

    ``start_line`` and ``fields`` come from the HTTP message or field list in the content block,
    with field names lowercased. ``payload`` is the rest of the block, unmodified. Its length and
    base32 SHA-1 digest are computed, whereas ``declared_digest`` is read from the record header.
    """

    record_id: str | None = None
    record_type: str = "damaged"
    target_uri: str | None = None
    date: str | None = None
    concurrent_to: tuple[str, ...] = ()
    refers_to: str | None = None
    declared_digest: str | None = None
    start_line: str | None = None
    fields: dict[str, str] | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def compress_gzip_member(data: bytes, level: int) -> bytes:
    """Compress data into a gzip member that can be decompressed independently."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, setting ``Content-Length`` to the size of its block."""
    header_bytes = serialize_fields({**headers, "Content-Length": len(block)})
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_bytes, block)


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive.

    Truncated or corrupt data yields a record of type ``damaged``, and parsing resumes after it.
    """
    for data in (
        _decompress_members(archive) if archive.startswith(_GZIP_MAGIC) else [archive]
    ):
        yield from [Record()] if data is None else _parse_uncompressed_records(data)


def parse_chunks(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Yield the records of an uncompressed archive that has been split on ``RECORD_START``.

    Chunks are buffered until a record reaches its declared length, so only one record is in memory.
    """
    buffer, remaining_bytes = [], 0
    for index, chunk in enumerate(chunks):
        data = RECORD_START + chunk if index else chunk
        remaining_bytes = (remaining_bytes if buffer else _declared_size(data)) - len(
            data
        )
        buffer.append(data)
        if remaining_bytes <= 0:
            yield from _parse_uncompressed_records(b"".join(buffer))
            buffer = []
    yield from _parse_uncompressed_records(b"".join(buffer))


def _declared_size(chunk: bytes) -> int:
    """Return the header size plus ``Content-Length``, or 0 if the chunk has no valid length."""
    # If the block starts like a record, the split moves the header's last newline to the next chunk.
    separator = _BLANK_LINE.search(chunk + b"\n")
    length = (
        _fields(chunk[: separator.start()]).get("content-length", "")
        if separator
        else ""
    )
    return separator.end() + int(length) if _LENGTH.fullmatch(length) else 0


def _decompress_members(archive: bytes) -> Iterator[bytes | None]:
    """Yield the content of each gzip member, or None if it can't be decompressed."""
    start = 0
    while 0 <= start < len(archive):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        offset = start
        while not decompressor.eof and (
            chunk := archive[offset : offset + _INFLATE_BYTES]
        ):
            offset += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                break
        if decompressor.eof:
            yield b"".join(parts)
            start = offset - len(decompressor.unused_data)
        else:
            yield None
            start = archive.find(_GZIP_MAGIC, start + 1)


def _parse_uncompressed_records(data: bytes) -> Iterator[Record]:
    last_record_end = offset = 0
    while (start := data.find(b"WARC/1.", offset)) >= 0:
        if not (separator := _BLANK_LINE.search(data, start)):
            break
        headers = _fields(data[start : separator.start()])
        offset = separator.end()
        length = headers.get("content-length", "")
        if _LENGTH.fullmatch(length) and offset + int(length) <= len(data):
            if data[last_record_end:start].strip():
                yield Record()
            yield _parse_record(headers, data[offset : offset + int(length)])
            last_record_end = offset = offset + int(length)
    if data[last_record_end:].strip():
        yield Record()


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    content_type = headers.get("content-type", "").lower()
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        http_header, payload = [*_BLANK_LINE.split(block, maxsplit=1), b""][:2]
        first_line, _, field_lines = http_header.partition(b"\n")
        start_line = first_line.decode(errors="replace").strip()
        fields = _fields(field_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block), b""
    return Record(
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type", "unknown").lower(),
        target_uri=headers.get("warc-target-uri"),
        date=headers.get("warc-date"),
        concurrent_to=tuple(
            filter(None, headers.get("warc-concurrent-to", "").split(", "))
        ),
        refers_to=headers.get("warc-refers-to"),
        declared_digest=headers.get("warc-payload-digest"),
        start_line=start_line,
        fields=fields,
        payload_bytes=len(payload),
        payload_digest=payload_digest(payload),
        payload=payload,
    )


def _fields(lines: bytes) -> dict[str, str]:
    """Parse header fields, joining the values of repeated names with commas."""
    fields = {}
    for name, value in _FIELD.findall(
        _HEADER_CONTINUATION.sub(" ", lines.decode(errors="replace"))
    ):
        fields.setdefault(name.lower(), []).append(value.rstrip())
    return {name: ", ".join(values) for name, values in fields.items()}
