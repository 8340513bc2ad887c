"""Serialize and parse WARC 1.1 records (ISO 28500) and HTTP chunked transfer encoding (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END_PATTERN = re.compile(rb"\r?\n")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def whole_number(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def scan_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields (with lowercased names) and block of each record in a plain or gzipped archive.

    The block is None if the record is truncated or has no valid length. Bytes between records are skipped.
    Corrupt gzip data ends the scan with a final record that has no fields or block.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_header_fields(stream)
                length = whole_number(fields.get("content-length"))
                block = (
                    stream.read(length)
                    if length is not None and 0 <= length < 2**31
                    else None
                )
                yield fields, (
                    block if block is not None and len(block) == length else None
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join([b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")])


def _decode_chunked(message: bytes, position: int) -> bytes | None:
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if end > len(message) or not (
            chunk_end := _CHUNK_END_PATTERN.match(message, end)
        ):
            break
        chunks.append(message[size_line.end() : end])
        position = chunk_end.end()
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body without chunk framing, extensions or trailers, or None if the framing is invalid."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        return None
    if _CHUNKED_HEADER_PATTERN.search(message, 0, header_end.start()):
        return _decode_chunked(message, header_end.end())
    return message[header_end.end() :]
