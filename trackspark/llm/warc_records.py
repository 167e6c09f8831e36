"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, http_line string, fields array<struct<name: string, value: string>>, payload binary, "
    "payload_bytes long, payload_digest string, is_intact boolean"
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in uppercase base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from consecutive chunks of a file, buffering one record at a time.

    Blocks are delimited by ``Content-Length``, so they may contain any bytes, including other records. Bytes outside
    a record are skipped, and a truncated final record is yielded with its partial content.
    """
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (block := _seek_first_block(buffer)) and block.stop <= len(buffer):
            yield _parse_record(
                bytes(buffer[: block.start]), bytes(buffer[block]), is_complete=True
            )
            del buffer[: block.stop]
    if block := _seek_first_block(buffer):
        yield _parse_record(
            bytes(buffer[: block.start]), bytes(buffer[block]), is_complete=False
        )


def build_corrupt_record(file_name: str, start: int, end: int) -> dict:
    """Build a placeholder record for an unreadable byte range of a file."""
    location = [("file", file_name), ("start", str(start)), ("end", str(end))]
    record = _parse_record(repr(location).encode(), b"", is_complete=False)
    return record | {"record_type": "damage", "fields": location}


def _seek_first_block(buffer: bytearray) -> slice | None:
    """Discard the bytes before the first valid header and return the slice of its content block, if any."""
    while (start := buffer.find(RECORD_START)) >= 0:
        del buffer[:start]
        if (end := buffer.find(_BLANK_LINE)) < 0:
            break
        if length_match := _CONTENT_LENGTH.search(bytes(buffer[:end])):
            return slice(
                end + len(_BLANK_LINE), end + len(_BLANK_LINE) + int(length_match[1])
            )
        del buffer[:end]
    return None


def _parse_record(header_bytes: bytes, block: bytes, is_complete: bool) -> dict:
    all_headers = _parse_header_fields(header_bytes)
    headers = dict(all_headers)
    record_type = headers.get("warc-type")
    content_type = headers.get("content-type", "")
    http_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_head, *rest = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
        first_line, _, http_headers = http_head.partition(b"\n")
        http_line = first_line.decode(errors="replace").strip()
        fields = _parse_header_fields(http_headers)
        payload = b"".join(rest)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_header_fields(block), b""

    digest = payload_digest(payload)
    declared_digest = headers.get("warc-payload-digest", "").upper()
    can_verify = (
        record_type != "revisit"
        and declared_digest.startswith("SHA1:")
        and len(declared_digest) == len(digest) + 5
    )
    return {
        "record_id": headers.get("warc-record-id")
        or f"<urn:sha1:{payload_digest(header_bytes + block)}>",
        "record_type": record_type,
        "concurrent_to": [
            value for name, value in all_headers if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "http_line": http_line,
        "fields": fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "is_intact": is_complete
        and (not can_verify or declared_digest.endswith(digest)),
    }


def _parse_header_fields(header_bytes: bytes) -> list[tuple[str, str]]:
    unfolded = _HEADER_CONTINUATION.sub(" ", header_bytes.decode(errors="replace"))
    return [(name.lower(), value.rstrip()) for name, value in _FIELD.findall(unfolded)]
