"""Encode and parse WARC records: gzip members, WARC and HTTP headers, and chunked transfer encoding."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLDED_LINE_BREAK = re.compile(rb"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class FramingError(ValueError):
    """Raised when gzip, WARC or HTTP framing is malformed. The message identifies the problem."""


def encode_digest(sha1_digest: bytes) -> str:
    return b32encode(sha1_digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_digest(sha1(payload).digest())


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so readers can seek to it. Fields set to None are omitted."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + 2 * _CRLF, compresslevel=1, mtime=0)


def split_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a plain or gzipped archive. Header field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise FramingError("damaged archive")
            header_lines = []
            while (line := stream.readline()).strip():
                header_lines.append(line)
            fields = _parse_header_fields(b"".join(header_lines))
            length = int(fields["content-length"])
            block = stream.read(length)
            if len(block) != length or stream.read(4) != 2 * _CRLF:
                raise FramingError("damaged archive")
            yield fields, block
    except (
        OSError,
        EOFError,
        KeyError,
        ValueError,
        OverflowError,
        zlib.error,
    ) as error:
        raise FramingError("damaged archive") from error


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap an HTML payload in an HTTP response with chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP body with chunk framing removed. Content encoding is part of the payload and is preserved."""
    header_separator = _BLANK_LINE.search(message)
    if not header_separator:
        raise FramingError("no end of HTTP header")
    transfer_encoding = _parse_header_fields(message[: header_separator.start()]).get(
        "transfer-encoding", ""
    )
    if not transfer_encoding.lower().endswith("chunked"):
        return message[header_separator.end() :]
    chunks, position = [], header_separator.end()
    while size_line := _CHUNK_SIZE_LINE.match(message, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        position = size_line.end() + size + len(_CRLF)
        if message[position - len(_CRLF) : position] != _CRLF:
            break
        chunks.append(message[size_line.end() : position - len(_CRLF)])
    raise FramingError("bad chunk framing")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE_BREAK.sub(b" ", header).decode(errors="replace").split("\n")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
