"""Write web pages to WARC archives, and read archives that may contain segmented records."""

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob
from airtally.llm import warc_records
from airtally.llm.arrays import SLICE_BYTES, SLICE_ROWS, bytes_of, run_offsets
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import Batches, Columns, map_batches
from airtally.llm.warc_records import (
    BLANK_LINE,
    CorruptRecordError,
    Record,
    record_id,
    sha1_label,
)
from airtally.workspace import intermediate_tables, materialize_as_table

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "payload binary, fault string, page_id long, record_id string, record_type string, url string, "
    "refers_to_record string, payload_digest string"
)
_SEGMENT_SCHEMA = "block binary, origin string, number long, fields map<string, string>"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each (``page_id``, ``url``, ``html``) to gzip files in a new directory.

    The payload is the UTF-8 HTML (empty if null), stored as a chunked HTTP response. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is stored in full
    and the others become revisit records. Blocks larger than ``segment_bytes`` are split into
    continuation records, which bounds how much a reader has to buffer.

    The id is written to a ``Page-ID`` field. A page with a null id is written as a revisit where
    possible, but is never the target of one. A null URL becomes ``about:blank``. Duplicate input
    rows produce duplicate records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    with intermediate_tables(pages.sparkSession) as store:
        originals = store(
            pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        pages = join_lookup(pages, originals, "digest", spread_by="page_id").drop(
            "digest"
        )
        build = partial(_build_records, date, segment_bytes, chunk_bytes)
        # The text writer leaves the bytes unchanged, and its line separator terminates each record.
        records = map_batches(pages, build, "record binary").select(
            F.col("record").cast("string")
        )
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE.decode())


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC records in a directory, reassembling segments and stripping HTTP framing.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload``
    and ``payload_digest``. A revisit has its declared digest and a null payload. A corrupt record
    has a null payload and a ``fault``: ``wrong_length``, ``missing_segment``,
    ``wrong_total_length``, ``bad_chunks`` or ``wrong_digest``.

    Segments may be spread across files in any order, and are the only data shuffled. Duplicate
    records are preserved. Files named ``*.gz`` are streamed; others are loaded whole.
    """
    chunks = _read_file_chunks(spark, escape_glob(input_dir))
    segments = map_batches(chunks, _find_segments, _SEGMENT_SCHEMA)
    by_origin = segments.repartition("origin").sortWithinPartitions("origin", "number")
    reassembled = map_batches(by_origin, _join_segments, _RECORD_SCHEMA)
    return map_batches(chunks, _decode_records, _RECORD_SCHEMA).union(reassembled)


def summarize_records(records: DataFrame) -> DataFrame:
    """Summarize the output of ``read_archives``, replacing the payload with ``payload_bytes``.

    A revisit gets the payload size of the response it references, and that response's page id as
    ``refers_to``. Both are null if the response is missing from the archives.
    """
    length = F.length("payload").cast("long")
    metadata = materialize_as_table(
        records.withColumn("payload_bytes", length).drop("payload")
    )
    target_ids = (
        metadata.select(F.col("refers_to_record").alias("record_id"))
        .dropna()
        .distinct()
    )
    originals = materialize_as_table(
        metadata.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
        .join(target_ids, "record_id")
        .withColumnRenamed("record_id", "refers_to_record")
    )
    resolved = join_lookup(
        metadata, originals, "refers_to_record", spread_by="record_id"
    )
    full_length = F.coalesce("payload_bytes", "full_bytes")
    return resolved.withColumn("payload_bytes", full_length).drop("full_bytes")


def _build_records(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Batches
) -> Iterator[Columns]:
    def encode_page(page_id, url, payload, original) -> Iterator[bytes]:
        digest = sha1_label(payload)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id(
                f"{digest} {repr(url) if page_id is None else page_id}"
            ),
            "WARC-Date": date,
            "WARC-Target-URI": _NOT_IN_URI.sub(
                lambda match: quote(match[0]), url or "about:blank"
            ),
            "WARC-Payload-Digest": digest,
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        if original in (None, page_id):
            block = _HTTP_HEAD + warc_records.encode_chunked(payload, chunk_bytes)
            return warc_records.serialize_segments(fields, block, segment_bytes)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(f"{digest} {original}"),
        }
        return warc_records.serialize_segments(fields, _HTTP_HEAD, segment_bytes)

    return _batch_rows(
        (record,) for page in _iter_rows(batches) for record in encode_page(**page)
    )


def _read_file_chunks(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each ``file`` as consecutive binary rows. Neither reader splits a file across tasks."""
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    lines = spark.read.text(
        pattern, lineSep="\n", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    uncompressed = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    uncompressed = uncompressed.filter(~F.col("_metadata.file_name").endswith(".gz"))
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n"))
    return lines.select(file_id, line.alias("content")).union(
        uncompressed.select(file_id, "content")
    )


def _parse_files(batches: Batches) -> Iterator[Record]:
    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            file_ids, (data, offsets) = batch["file"].to_numpy(), bytes_of(
                batch["content"]
            )
            runs = run_offsets(file_ids)
            for start, stop in zip(runs, runs[1:]):
                yield file_ids[start], data[offsets[start] : offsets[stop]].tobytes()

    for _, file_chunks in groupby(iter_chunks(), itemgetter(0)):
        yield from warc_records.parse(chunk for _, chunk in file_chunks)


def _decode_records(batches: Batches) -> Iterator[Columns]:
    records = (
        r for r in _parse_files(batches) if "warc-segment-number" not in r.fields
    )
    return _batch_rows(
        _record_to_row(record, partial(_get_unsegmented_block, record))
        for record in records
    )


def _find_segments(batches: Batches) -> Iterator[Columns]:
    return _batch_rows(
        (
            record.block,
            record.fields.get("warc-segment-origin-id")
            or record.fields.get("warc-record-id"),
            record.number("warc-segment-number"),
            record.fields,
        )
        for record in _parse_files(batches)
        if "warc-segment-number" in record.fields
    )


def _join_segments(batches: Batches) -> Iterator[Columns]:
    def reassemble_records() -> Iterator[tuple]:
        for _, rows in groupby(_iter_rows(batches), itemgetter("origin")):
            segments, copy_count = {}, 0
            for row in rows:
                copy_count += row["number"] == 1
                if row["number"] not in segments or row["block"] is not None:
                    segments[row["number"]] = Record(dict(row["fields"]), row["block"])
            first_segment = next(iter(segments.values()))
            output_row = _record_to_row(
                first_segment, partial(warc_records.reassemble, segments)
            )
            yield from (output_row for _ in range(max(copy_count, 1)))

    return _batch_rows(reassemble_records())


def _get_unsegmented_block(record: Record) -> bytes:
    if record.block is None:
        raise CorruptRecordError("wrong_length")
    return record.block


def _record_to_row(record: Record, get_block: Callable[[], bytes]) -> tuple:
    get_field = record.fields.get
    payload = None
    digest = get_field("warc-payload-digest")
    fault = None
    try:
        block = get_block()
        if get_field("warc-type") != "revisit":
            is_http = (
                get_field("content-type", "").lower().startswith("application/http")
            )
            body = warc_records.http_payload(block) if is_http else block
            body_digest = sha1_label(body)
            if (
                digest
                and len(digest) == len(body_digest)
                and digest.lower() != body_digest.lower()
            ):
                raise CorruptRecordError("wrong_digest")
            payload, digest = body, body_digest
    except CorruptRecordError as error:
        fault = str(error)
    field_names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    return (
        payload,
        fault,
        record.number("page-id"),
        *map(get_field, field_names),
        digest,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Columns]:
    """Group rows into bounded batches, estimating each row's size from its first value."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[0] or b"")
        if batch_bytes >= SLICE_BYTES or len(batch) >= SLICE_ROWS:
            yield list(map(list, zip(*batch)))
            batch, batch_bytes = [], 0
    if batch:
        yield list(map(list, zip(*batch)))
