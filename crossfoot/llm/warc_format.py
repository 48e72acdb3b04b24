"""Encoding and decoding of WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = "\r\n\r\n"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_GZIP_MAGIC = b"\x1f\x8b"
_TRANSFER_CHUNK_BYTES = 4096

HeaderFields = Mapping[str, object]


def encode_response(payload: bytes) -> bytes:
    """Encode the payload as an HTTP response with chunked transfer encoding."""
    starts = range(0, len(payload), _TRANSFER_CHUNK_BYTES)
    chunks = [
        *(payload[start : start + _TRANSFER_CHUNK_BYTES] for start in starts),
        b"",
    ]
    return HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )


def decode_response(block: bytes) -> bytes | None:
    """Return the payload of a chunked or plain HTTP response, or ``None`` if its framing is invalid."""
    stream = io.BytesIO(block)
    if not stream.readline().startswith(b"HTTP/"):
        return None
    if "chunked" not in _read_fields(stream).get("transfer-encoding", "").lower():
        return stream.read()
    chunks = []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(min(size, len(block))))
            if len(chunks[-1]) != size or stream.readline() not in (b"\r\n", b"\n"):
                return None
    except ValueError:
        return None
    return b"".join(chunks)


def encode_records(
    fields: HeaderFields, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a record, plus continuation records for an oversized block, all without ``RECORD_END``."""
    origin_id = _new_record_id()
    if len(block) <= segment_bytes:
        yield encode_record({"WARC-Record-ID": origin_id, **fields}, block)
        return
    first_segment_fields = {
        "WARC-Record-ID": origin_id,
        **fields,
        "WARC-Segment-Number": 1,
    }
    yield encode_record(first_segment_fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        end = start + segment_bytes
        continuation_fields = {
            "WARC-Record-ID": _new_record_id(),
            "WARC-Type": "continuation",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield encode_record(continuation_fields, block[start:end])


def encode_record(fields: HeaderFields, block: bytes) -> bytes:
    """Encode a record without the trailing ``RECORD_END``, omitting fields that are ``None``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's fields, keyed by lowercase name, and block from a plain or gzipped archive.

    Corrupt data is reported as a record whose block is ``None``. Parsing then resumes at the next
    WARC version line, unless decompression has failed.
    """
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    in_corrupt_region = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                block = _read_block(stream, fields.get("content-length", ""))
                in_corrupt_region = block is None
                yield fields, block
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield {}, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_block(stream: BinaryIO, declared_length: str) -> bytes | None:
    """Read a block in chunks, so that a corrupt declared length cannot cause a huge allocation."""
    if not declared_length.isdecimal():
        return None
    chunks, remaining = [], int(declared_length)
    while remaining and (chunk := stream.read(min(remaining, 1 << 20))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return None if remaining else b"".join(chunks)
