"""Streaming WARC 1.1 encoding and decoding, with at most one chunk of a record in memory."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from demandlab.errors import DemandLabError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MAX_HEADER_BYTES = 2**24

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(DemandLabError):
    """An archive is truncated or malformed, or a payload does not match its digest."""


def encode_records(chunks: Iterable[dict], level: int) -> Iterator[bytes]:
    """Encode chunks as archive bytes, with one gzip member per record.

    Each chunk has ``data`` and ``is_last``; a record's first chunk also has its ``header``.
    """
    for chunk in chunks:
        if chunk["header"]:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            yield compressor.compress(_encode_record_headers(**chunk["header"]))
        yield compressor.compress(chunk["data"])
        if chunk["is_last"]:
            yield compressor.compress(_END_OF_RECORD) + compressor.flush()


def repack_records(chunks: Iterable[dict], level: int) -> Iterator[bytes]:
    """Re-encode ordered chunks from ``decode_records`` as archive bytes.

    Digests are recomputed to detect missing, duplicated or modified chunks.
    """
    expected_chunk = None
    for chunk in chunks:
        record_key = chunk["archive"], chunk["record_no"]
        if (record_key, chunk["chunk_no"]) != (expected_chunk or (record_key, 0)):
            raise CorruptArchiveError(
                f"a chunk is missing or repeated at record {chunk['record_id']}"
            )
        if not expected_chunk:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            hasher = hashlib.sha1()
            yield compressor.compress(chunk["head"])
        hasher.update(chunk["data"])
        if _base32(hasher.digest()) != chunk["running_digest"]:
            raise CorruptArchiveError(
                f"record {chunk['record_id']} does not match its digest"
            )
        yield compressor.compress(chunk["data"])
        expected_chunk = (
            None if chunk["is_last"] else (record_key, chunk["chunk_no"] + 1)
        )
        if not expected_chunk:
            yield compressor.compress(_END_OF_RECORD) + compressor.flush()
    if expected_chunk:
        raise CorruptArchiveError(f"record {chunk['record_id']} lacks its last chunk")


def _encode_record_headers(
    record_id: str,
    page_id: int | None,
    url: str,
    date: str,
    payload_bytes: int,
    payload_sha1: bytes,
    original: dict | None,
) -> bytes:
    """Encode a record's WARC and HTTP headers. A revisit has both headers but no payload."""
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{_base32(payload_sha1)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else payload_bytes),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _encode_header("WARC/1.1", fields) + http_header


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}


def _escape_url(url: str) -> str:
    return url.translate(_ESCAPES)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def decode_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Decode an uncompressed archive into chunks, yielding at least one per record.

    Each chunk includes the running SHA-1 of the payload up to and including that chunk. The
    ``head`` of a record's first chunk holds all bytes that precede the payload.
    """
    record_no = 0
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        record, raw_headers, remaining = _read_record_headers(stream)
        hasher, chunk_no = hashlib.sha1(), 0
        while remaining or not chunk_no:
            data = stream.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise CorruptArchiveError(f"record {record['record_id']} is cut short")
            hasher.update(data)
            remaining -= len(data)
            digest = _base32(hasher.digest())
            if not remaining:
                _validate_record_end(stream, record, digest)
            yield record | {
                "record_no": record_no,
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "running_digest": digest,
                "head": None if chunk_no else line + raw_headers,
                "data": data,
            }
            chunk_no += 1
        record_no += 1


def _read_record_headers(stream: BinaryIO) -> tuple[dict, bytes, int]:
    """Return a record's parsed metadata, raw header bytes and payload length in bytes."""
    fields, raw_headers = _read_fields(stream, MAX_HEADER_BYTES)
    http_fields = {}
    content_type = fields.get("content-type")
    remaining = _parse_int_field(fields, "content-length")
    if remaining is None or remaining < 0:
        raise CorruptArchiveError("a record lacks its length")
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, http_header = _read_fields(
            stream, min(remaining, MAX_HEADER_BYTES)
        )
        raw_headers = raw_headers + http_header
        remaining = remaining - len(http_header)
        content_type = http_fields.get("content-type")
    is_revisit = fields.get("warc-type") == "revisit"
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "content_type": content_type,
        "page_id": _parse_int_field(fields, "page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload_bytes": (
            _parse_int_field(http_fields, "content-length") if is_revisit else remaining
        ),
        "payload_digest": digest if algorithm == "SHA1" and len(digest) == 32 else None,
        "is_whole": not is_revisit and fields.keys().isdisjoint(_PARTIAL_RECORD_FIELDS),
    }
    return record, raw_headers, remaining


_PARTIAL_RECORD_FIELDS = ("warc-truncated", "warc-segment-number")


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Read to the next blank line; return fields keyed by lowercase name, and the raw bytes."""
    fields, name, raw_headers = {}, None, bytearray()
    while True:
        line = stream.readline(max_bytes - len(raw_headers))
        raw_headers += line
        text = line.rstrip(b"\r\n").decode(errors="replace")
        if not text:
            return fields, bytes(raw_headers)
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip(' \t')}".lstrip(" ")
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip(" \t")


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None


def _validate_record_end(stream: BinaryIO, record: dict, digest: str) -> None:
    if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise CorruptArchiveError(
            f"record {record['record_id']} does not end where it says"
        )
    if record["is_whole"] and record["payload_digest"] not in (None, digest):
        raise CorruptArchiveError(
            f"record {record['record_id']} does not match its digest"
        )
