"""Serialize and parse individual WARC (Web ARChive) 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

# Terminates a WARC header, an HTTP header, or a whole record.
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_START = re.compile(rb"[^\r\n]")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


class WarcError(ValueError):
    """Raised when an archive is truncated or malformed."""


def base32_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest in base32, as used in WARC headers."""
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    return base32_digest(hashlib.sha1(payload).digest())


def target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header. Return ``about:blank`` for a missing or empty URL."""
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Fields set to None are omitted."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ("WARC/1.1", *field_lines, f"Content-Length: {len(block)}")
    ).encode()
    return gzip.compress(
        b"".join((header, BLANK_LINE, block, BLANK_LINE)), level, mtime=0
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block from a stream of uncompressed chunks.

    Blocks are delimited by Content-Length, so they may contain blank lines or even other records.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_next_chunk() -> None:
        if (chunk := next(chunks, None)) is None:
            raise WarcError("the last record is cut off")
        buffer.extend(chunk)

    for chunk in chunks:
        buffer.extend(chunk)
        while start_match := _RECORD_START.search(buffer):
            del buffer[: start_match.start()]
            while (header_end := buffer.find(BLANK_LINE)) < 0:
                read_next_chunk()
            fields = _parse_header(bytes(buffer[:header_end]))
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            while len(buffer) < block_end + len(BLANK_LINE):
                read_next_chunk()
            if not buffer.startswith(BLANK_LINE, block_end):
                raise WarcError(
                    f"the record {fields.get('warc-record-id')} does not have its stated length"
                )
            yield fields, bytes(buffer[block_start:block_end])
            del buffer[:block_end]


def _parse_header(header: bytes) -> dict[str, str]:
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise WarcError(f"expected the header of a record, found {header[:60]!r}")
    return fields
