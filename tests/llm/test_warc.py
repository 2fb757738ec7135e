import base64
import gzip
import hashlib
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import warc, warc_format
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import settings as spark_settings
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.binary(max_size=200), st.integers(1, 50))
@settings(deadline=None, database=None)
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    message = warc_format.HTTP_RESPONSE_HEADER + warc_format.encode_chunked(
        payload, chunk_size
    )
    assert warc_format.extract_http_payload(message) == payload
    assert warc_format.extract_http_payload(message[:-5]) is None


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pages_round_trip_with_segmented_and_revisit_records(
    spark, tmp_path, broadcast_limit
):
    # Synthetic payloads that mimic the archive's own delimiters and headers.
    fragments = [
        "\r\n",
        "\r",
        "\n",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        "Content-Length: 3",
        "0\r\n\r\n",
        "\0",
        "é",
        "﻿",
    ]
    htmls = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.Random(seed).choices(fragments, k=seed * 60))
            for seed in range(40)
        ),
        *["hot"] * 30,
    ]
    pages = [
        (len(htmls) - i, [None, "http://a.example/ä b\r\nWARC-Type: x"][i % 2], html)
        for i, html in enumerate(htmls)
    ]
    path = str(tmp_path / "crawl")
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).selectExpr(
            "*", "1 AS payload", "2 AS original"
        )
        warc.write_archives(pages_df, path, segment_bytes=700, chunk_bytes=300)
        records_df = warc.read_archives(spark, path)
        index_rows = values(warc.build_page_index(records_df))

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items(), reverse=True)
    }
    type_and_ref_by_id = {
        page_id: ("revisit", min_id_by_payload[payload])
        for page_id, payload in payloads.items()
    }
    type_and_ref_by_id |= dict.fromkeys(min_id_by_payload.values(), ("response", None))
    assert index_rows == sorted(
        (page_id, len(data), sha1(data), *type_and_ref_by_id[page_id])
        for page_id, data in payloads.items()
    )
    responses = values(
        records_df.filter("record_type = 'response'"), "page_id", "payload", "fault"
    )
    assert responses == sorted(
        (page_id, payload, None) for payload, page_id in min_id_by_payload.items()
    )
    archive = max(
        (tmp_path / "crawl").glob("*.warc.gz"), key=lambda file: file.stat().st_size
    ).read_bytes()
    assert (
        len(
            list(
                warc_format.parse_records([zlib.decompressobj(31).decompress(archive)])
            )
        )
        == 1
    )
    assert b"WARC-Type: continuation" in gzip.decompress(archive)


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
        (None, None, "alone"),
    ]
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path / "crawl"),
        min_revisit_bytes=3,
    )
    index_df = warc.build_page_index(warc.read_archives(spark, str(tmp_path / "crawl")))
    assert values(index_df, "page_id", "payload_bytes", "refers_to") == [
        (None, 3, 3),
        (None, 5, None),
        (1, 2, None),
        (2, 2, None),
        (3, 3, None),
        (3, 3, None),
    ]


def test_rows_with_same_id_and_payload_keep_separate_segments_and_urls(spark, tmp_path):
    pages = [(page_id, url, "long" * 100) for page_id in (None, 1, 2) for url in "aab"]
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path / "crawl"),
        segment_bytes=90,
    )
    records_df = warc.read_archives(spark, str(tmp_path / "crawl"))
    assert values(records_df, "page_id", "url", "fault") == [
        (page_id, url, None) for page_id, url, _ in pages
    ]
    assert values(
        warc.build_page_index(records_df), "page_id", "payload_bytes", "refers_to"
    ) == [(page_id, 400, None if page_id == 1 else 1) for page_id, _, _ in pages]


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    # Synthetic archives with deliberately corrupted records.
    message = (
        warc_format.HTTP_RESPONSE_HEADER
        + b"5;note=x\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: y\r\n\r\n"
    )

    def build_segments(
        record_id, block=message, total=len(message), digest=sha1(b"hello world")
    ):
        segment_blocks = [
            block[start : start + 11] for start in range(0, len(block), 11)
        ]
        response_header = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
        }
        headers = [response_header | {"Content-Type": "application/http"}]
        headers += [
            {"WARC-Type": "continuation", "warc-segment-origin-id": record_id}
            for _ in segment_blocks[1:]
        ]
        headers[-1]["WARC-Segment-Total-Length"] = total
        return [
            warc_format.serialize_record(
                fields | {"WARC-Segment-Number": segment_number}, segment_block
            )
            for segment_number, (fields, segment_block) in enumerate(
                zip(headers, segment_blocks), 1
            )
        ]

    records = [
        *build_segments("sound") * 2,
        *build_segments("no-first")[1:],
        *build_segments("no-last")[:-1],
        *build_segments("conflict"),
        build_segments("conflict", message.upper())[3],
        *build_segments("length", total=5),
        *build_segments("chunks", message.replace(b"6\r\n", b"9\r\n")),
        *build_segments("digest", digest=sha1(b"other")),
    ]
    random.Random(0).shuffle(records)
    truncated_record = warc_format.serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "cut"}, b"0123456789"
    )[:-6]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*records[::2], truncated_record]))
    )
    (tmp_path / "b.warc").write_bytes(b"stray line\r\n".join(records[1::2]))
    assert values(
        warc.read_archives(spark, str(tmp_path)), "record_id", "fault", "payload"
    ) == [
        ("chunks", "broken_chunks", None),
        ("conflict", "conflicting_segments", None),
        ("cut", "truncated", None),
        ("digest", "wrong_digest", None),
        ("length", "wrong_total_length", None),
        ("no-first", "missing_segment", None),
        ("no-last", "missing_segment", None),
        ("sound", None, b"hello world"),
    ]
