"""Streaming serialization and parsing of WARC 1.1 records (ISO 28500), with at most one payload chunk in memory."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the conventional encoding in WARC headers."""
    return base64.b32encode(digest).decode()


def escape_header_value(value: str | None) -> str | None:
    """Percent-encode spaces and control characters to prevent header injection."""
    return value and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


def build_record_header(
    fields: dict[str, str | None], media_type: str, payload_bytes: int
) -> bytes:
    """Serialize a record's WARC and HTTP headers. A revisit declares the payload length but omits the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    stored_bytes = payload_bytes if fields["WARC-Type"] == RESPONSE else 0
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + http_header


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the payload chunks of each record in an uncompressed stream. An empty payload yields one empty chunk.

    The payload of an HTTP record starts after the HTTP headers. Malformed or truncated records raise ``ValueError``.
    """
    while version := stream.readline(len(b"WARC/0.17\r\n")):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version!r}")
        headers = _read_header_fields(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A record does not state its length")
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").lower().startswith("application/http"):
            remaining -= _skip_http_headers(stream, remaining)

        record = {"record_id": headers.get("warc-record-id"), "headers": headers}
        hasher = hashlib.sha1(usedforsecurity=False)
        payload_bytes = remaining
        for chunk_number in range(max(-(-payload_bytes // chunk_bytes), 1)):
            read_size = min(remaining, chunk_bytes)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise ValueError(f"The record {record['record_id']} is cut off")
            hasher.update(data)
            remaining -= read_size
            progress = {
                "is_last": not remaining,
                "bytes_so_far": payload_bytes - remaining,
                "digest_so_far": encode_base32(hasher.digest()),
            }
            yield {**record, "chunk_number": chunk_number, "data": data, **progress}


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first empty line, lowercasing names and unfolding continuation lines."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _skip_http_headers(stream: BinaryIO, block_bytes: int) -> int:
    skipped_bytes, at_line_start = 0, True
    while skipped_bytes < block_bytes and (
        line := stream.readline(min(block_bytes - skipped_bytes, 2**16))
    ):
        skipped_bytes += len(line)
        if at_line_start and line in (b"\r\n", b"\n"):
            break
        at_line_start = line.endswith(b"\n")
    return skipped_bytes
