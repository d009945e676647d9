from __future__ import annotations

import gzip
import io

import duckdb
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from shelfcast.llm.warc import (
    WarcSettings,
    list_archives,
    read_warc,
    resolve_revisits,
    write_warc,
)
from shelfcast.llm.warc_format import (
    RESPONSE_HEADER,
    encode_chunked,
    parse_records,
    serialize_record,
    decode_chunked,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
MESSAGE = RESPONSE_HEADER + encode_chunked(b"hello world", 4)
DIGEST_OF_ABC = "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def make_response_record(record_id: str, block: bytes, **fields) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        headers | {key.replace("_", "-"): value for key, value in fields.items()}, block
    )


def make_continuation_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {
        "WARC-Segment-Origin-ID": origin_id,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(
        {"WARC-Type": "continuation", "WARC-Record-ID": f"{origin_id}{segment_number}"}
        | fields,
        block,
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert decode_chunked(encode_chunked(payload, chunk_bytes)) == payload


def test_decode_chunked_drops_extensions_and_trailers_and_rejects_malformed_input():
    assert (
        decode_chunked(b"A;x=1\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n")
        == b"0123456789"
    )
    for body in (b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"2\r\nab\r\n", b"z\r\n"):
        assert decode_chunked(body) is None


def test_parses_folded_headers_case_insensitively():
    stream = io.BytesIO(
        b"WARC/1.0\r\nwarc-TYPE: a\r\n\tb\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    )
    assert list(parse_records(stream)) == [
        ({"warc-type": "a b", "content-length": "2"}, b"hi")
    ]


def test_pages_round_trip_through_segments_and_revisits(spark, tmp_path):
    repeated_text = generate_text(0, 300)
    warc_like_text = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        *["a" * 99, "é" * 50] * 2,
        *[repeated_text] * 9,
    ]
    rows = [(i - 3, f"http://a.example/{i}", text) for i, text in enumerate(texts)]
    rows += [
        (None, None, "no id"),
        (50, "http://a.example/\r\nWARC-Type: x", "twice"),
        (50, "", "twice"),
    ]
    output_dir = str(tmp_path / "with space")
    archives = write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).repartition(3),
        output_dir,
        WarcSettings(500, 64),
    )
    assert sorted(archives.collect()) == sorted(
        list_archives(spark, output_dir).collect()
    )

    actual = resolve_revisits(read_warc(archives)).collect()
    assert {row.status for row in actual} == {"ok"} and max(
        row.segments for row in actual
    ) > 100
    payloads = sorted((str(row.page_id), bytes(row.original.payload)) for row in actual)
    assert payloads == sorted(
        (str(page_id), (html or "").encode()) for page_id, _, html in rows
    )
    revisits = {
        row.page_id: row.original.page_id
        for row in actual
        if row.record_type == "revisit"
    }
    assert revisits == {9: 7} | dict.fromkeys(range(11, 19), 10)
    assert {row.url for row in actual if row.page_id == 50} == {
        "http://a.example/%0D%0AWARC-Type:%20x",
        "about:blank",
    }


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    # The malformed records are synthetic test data.
    first = MESSAGE[:40]
    second = MESSAGE[40:95]
    third = MESSAGE[95:]
    total_length = len(MESSAGE)
    names = ("whole", "gap", "endless", "long", "conflict")
    files = {
        "a.warc": [
            make_response_record(name, first, WARC_Segment_Number=1) for name in names
        ],
        "b.warc": [
            make_continuation_record(name, 3, third, total_length + (name == "long"))
            for name in names
            if name != "endless"
        ],
        "c.warc": [
            make_continuation_record(name, 2, second)
            for name in (*names, "whole")
            if name != "gap"
        ],
        "d.warc": [
            make_continuation_record("conflict", 2, second.upper()),
            make_continuation_record("headless", 2, second, total_length),
            make_response_record("framing", MESSAGE[:-9]),
            make_response_record(
                "digest", MESSAGE, WARC_Payload_Digest="sha1:" + "A" * 32
            ),
            make_response_record(
                "plain",
                b"HTTP/1.1 200 OK\r\n\r\nabc",
                WARC_Payload_Digest=DIGEST_OF_ABC,
            ),
            make_response_record("cut", MESSAGE)[:-30],
        ],
        "e.warc.gz": [
            gzip.compress(make_response_record("packed", MESSAGE)),
            gzip.compress(make_response_record("lost", MESSAGE))[:40],
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
    actual = read_warc(list_archives(spark, str(tmp_path))).collect()
    assert {row.record_id: row.status for row in actual} == {
        **dict.fromkeys(("whole", "plain", "packed"), "ok"),
        **dict.fromkeys(("gap", "endless", "headless"), "missing_segment"),
        "long": "wrong_length",
        "conflict": "conflicting_segments",
        "framing": "broken_http",
        "digest": "wrong_digest",
        None: "corrupt_archive",
    }
    assert len(actual) == 12 and {
        bytes(row.payload) for row in actual if row.payload
    } == {b"hello world", b"abc"}


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert resolve_revisits(
        read_warc(write_warc(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)))
    ).isEmpty()


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    pages = load_sample_table(spark, "pages")
    duplicates = pages.filter("page_id % 3 = 0").selectExpr(
        "-1 - page_id as page_id", "url", "if(page_id > 9, html, null)"
    )
    pages.union(duplicates).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        assert_same_rows(
            archived_pages(spark, str(tmp_path)),
            connection.sql(ARCHIVED_PAGES_SQL).fetchall(),
        )
