"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_SCAN_BYTES = 1 << 16
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def decompress_member(member: bytes) -> bytes:
    """Decompress a single gzip member and return the raw record."""
    return zlib.decompress(member, _GZIP_WBITS)


def scan_members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed record of each gzip member in a file."""
    offset, buffer = 0, b""
    while buffer := buffer or source.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or source.read(_SCAN_BYTES)):
                raise ValueError(f"The file ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def unpack_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    content_length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or content_length < 0
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("These bytes are not one whole WARC record")
    return fields, body[:content_length]


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP response status line and headers for an HTML payload."""
    headers = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\n{headers}".encode() + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header line."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URL
    )


def make_record_id(*parts: object) -> str:
    """Derive a deterministic id from ``parts``, so records can be referenced without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def format_digest_field(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest in the conventional WARC form, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}"


def parse_digest_field(field: str) -> str | None:
    """Convert a ``format_digest_field`` value back to hex; return None for any other format."""
    match = re.fullmatch("sha1:([A-Z2-7]{32})", field)
    return match and base64.b32decode(match[1]).hex()
