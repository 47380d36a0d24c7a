"""WARC tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import random

import pyarrow as pa
import pytest

from airtally.llm import warc, warc_records
from airtally.llm.warc_records import sha1_label
from tests.builders import rows
from tests.llm.samples import sort_nulls_first, prose, make_df

LONG_TEXT = prose(1, 5000) + "é🛫"
FRAMING_LIKE_PAYLOAD = (
    "\r\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n5\r\n0\r\n\r\n\x00\n"
)
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;name=value\r\nHello\r\nA\r\n, \r\nworld!\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_pages_df(spark, page_rows):
    return make_df(
        spark, page_rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def record(record_id, block, *extra_headers, kind="response"):
    header_lines = [
        *(
            "WARC/1.0",
            f"WARC-Type: {kind}",
            f"warc-record-id:\r\n  <{record_id}>",
            *extra_headers,
        ),
        *("Content-Type: application/http", f"Content-Length: {len(block)}", "", ""),
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, total=len(CHUNKED_RESPONSE)):
    def make_continuation(number, block, *extra_headers):
        segment_headers = (
            f"WARC-Segment-Origin-ID: <{record_id}>",
            f"WARC-Segment-Number: {number}",
        )
        return record(
            f"{record_id} {number}",
            block,
            *segment_headers,
            *extra_headers,
            kind="continuation",
        )

    return [
        record(record_id, CHUNKED_RESPONSE[:20], "WARC-Segment-Number: 1"),
        *(
            make_continuation(number, CHUNKED_RESPONSE[18 + number : 19 + number])
            for number in range(2, 12)
        ),
        make_continuation(
            12, CHUNKED_RESPONSE[30:], f"WARC-Segment-Total-Length: {total}"
        ),
    ]


@pytest.mark.parametrize("segment_bytes", [50, 1 << 20])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, segment_bytes, tiny_batches, no_broadcasts
):
    html_by_id = {
        9: LONG_TEXT,
        4: LONG_TEXT,
        7: LONG_TEXT,
        5: None,
        6: "",
        -1: FRAMING_LIKE_PAYLOAD,
        None: LONG_TEXT,
    }
    page_rows = [
        (page_id, "http://example.org/a b\r\nX: y", text)
        for page_id, text in html_by_id.items()
    ]
    page_rows += [(None, None, "no id"), (8, "", "twice"), (8, "", "twice")]
    output_dir = str(tmp_path / "crawl [1]")
    warc.write_archives(
        make_pages_df(spark, page_rows),
        output_dir,
        segment_bytes=segment_bytes,
        chunk_bytes=99,
    )
    records_df = warc.read_archives(spark, output_dir)

    first_id_by_html = {LONG_TEXT: 4, "": 5}
    expected = []
    for page_id, _, text in page_rows:
        payload, original_id = (text or "").encode(), first_id_by_html.get(
            text or "", page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha1_label(payload), *type_and_ref, None)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
    assert rows(warc.summarize_records(records_df), *columns) == sort_nulls_first(
        expected
    )
    assert rows(records_df.filter("page_id IN (-1, 4, 7)"), "payload", "url") == [
        (payload, "http://example.org/a%20b%0D%0AX:%20y")
        for payload in (None, FRAMING_LIKE_PAYLOAD.encode(), LONG_TEXT.encode())
    ]


def test_writes_standard_warc_and_skips_revisits_below_size_threshold(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "http://a", "abc"), (2, "http://b", "abc")])
    warc.write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=4, chunk_bytes=2)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    prefix, *raw_records = content.split(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert prefix == b"" and len(raw_records) == 2
    for raw_record in raw_records:
        headers, _, block = raw_record.partition(b"\r\n\r\n")
        assert (
            b"\r\nWARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
            in headers
        )
        assert headers.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))
        assert block.endswith(b"\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n" + b"\r\n\r\n")


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    records = [
        record("plain", CHUNKED_RESPONSE),
        record("unchunked", b"HTTP/1.1 200 OK\r\n\r\n5\r\nbody"),
        record("cut chunk", CHUNKED_RESPONSE[:-30]),
        record(
            "forged", CHUNKED_RESPONSE, f"WARC-Payload-Digest: {sha1_label(b'other')}"
        ),
        record("overlong", CHUNKED_RESPONSE).replace(b"Hello", b"Hello there"),
        *make_segmented_records("whole"),
        make_segmented_records("whole")[3],
        *make_segmented_records("gap")[::11],
        *make_segmented_records("no end")[:-1],
        *make_segmented_records("no start")[1:],
        *make_segmented_records("miscounted", total=5),
    ]
    random.Random(1).shuffle(records)
    truncated_record = record("cut", CHUNKED_RESPONSE)[:-9]
    (tmp_path / "a.warc").write_bytes(
        b"junk" + b"".join(records[::2]) + truncated_record
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert rows(
        warc.read_archives(spark, str(tmp_path)), "record_id", "payload", "fault"
    ) == [
        ("<cut chunk>", None, "bad_chunks"),
        ("<cut>", None, "wrong_length"),
        ("<forged>", None, "wrong_digest"),
        ("<gap>", None, "missing_segment"),
        ("<miscounted>", None, "wrong_total_length"),
        ("<no end>", None, "missing_segment"),
        ("<no start 2>", None, "missing_segment"),
        ("<overlong>", None, "wrong_length"),
        ("<plain>", b"Hello, \r\nworld!", None),
        ("<unchunked>", b"5\r\nbody", None),
        ("<whole>", b"Hello, \r\nworld!", None),
    ]


def test_parsing_is_independent_of_stream_chunk_boundaries():
    content = b"".join(make_segmented_records("x"))
    segments = list(warc_records.parse([content]))
    assert b"".join(segment.block for segment in segments) == CHUNKED_RESPONSE
    assert (
        list(warc_records.parse(content[i : i + 1] for i in range(len(content))))
        == segments
    )
