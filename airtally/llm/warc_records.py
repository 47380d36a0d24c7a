"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)
_FOLD = re.compile(r"\r\n[ \t]+")
_INTEGER = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A WARC record with lowercase field names. ``block`` is None on a Content-Length mismatch."""

    fields: dict[str, str]
    block: bytes | None

    def number(self, name: str) -> int | None:
        value = self.fields.get(name, "")
        return (
            int(value)
            if _INTEGER.fullmatch(value) and -(2**63) <= int(value) < 2**63
            else None
        )


class CorruptRecordError(ValueError):
    """Raised when a record's payload cannot be recovered. The message is the fault code."""


def sha1_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Return a deterministic id for ``name``, so that task retries write the same output."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without its terminating blank lines."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, using continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize(fields, block)
        return
    yield serialize({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        stop = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id} {number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if stop >= len(block) else None,
        }
        yield serialize(continuation, block[start:stop])


def parse(stream: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a stream of byte chunks, skipping any data between records."""
    stream, buffer = iter(stream), bytearray()

    def read_more() -> bool:
        chunk = next(stream, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        version = _VERSION_LINE.search(buffer)
        header_end = buffer.find(BLANK_LINE, version.start()) if version else -1
        if header_end < 0:
            del buffer[: version.start() if version else -len("WARC/1.1\r")]
            if read_more():
                continue
            if version:
                yield Record(_fields(buffer), None)
            return
        record = Record(_fields(buffer[version.start() : header_end]), None)
        del buffer[: header_end + len(BLANK_LINE)]
        length = record.number("content-length")
        if length is not None and length >= 0:
            while len(buffer) < length + len(CRLF) and read_more():
                pass
            if buffer.startswith(CRLF, length):
                record = record._replace(block=bytes(buffer[:length]))
                del buffer[:length]
        yield record


def reassemble(segments: Mapping[int, Record]) -> bytes:
    """Reassemble a record's block from its segments, keyed by segment number."""
    numbers = range(1, len(segments) + 1)
    if any(number not in segments for number in numbers):
        raise CorruptRecordError("missing_segment")
    blocks = [segments[number].block for number in numbers]
    if None in blocks:
        raise CorruptRecordError("wrong_length")
    total_length = segments[numbers[-1]].number("warc-segment-total-length")
    if total_length != sum(map(len, blocks)):
        raise CorruptRecordError(
            "missing_segment" if total_length is None else "wrong_total_length"
        )
    return b"".join(blocks)


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + BLANK_LINE
    )


def http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping any chunk sizes, extensions and trailers."""
    header, _, body = message.partition(BLANK_LINE)
    if not _CHUNKED.search(header):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        stop = size_match.end() + int(size_match[1], 16)
        if stop == size_match.end():
            return b"".join(chunks)
        if not body.startswith(CRLF, stop):
            break
        chunks.append(body[size_match.end() : stop])
        offset = stop + len(CRLF)
    raise CorruptRecordError("bad_chunks")


def _fields(header: bytearray) -> dict[str, str]:
    lines = _FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    field_parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in field_parts}
