"""Read and write WARC files, with support for revisit records, segmented records and chunked responses.

Each task streams its own files. Unsegmented records are decoded by the task that reads them. Only segments are
shuffled, so that records spanning multiple files can be reassembled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.storage import open_file, publish_file
from shelfcast.llm.warc_format import (
    RESPONSE_HEADER,
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
    parse_long,
)
from shelfcast.sources.folders import make_folder, materialize

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "segments": pa.int32(),
        "payload": pa.binary(),
        "status": pa.string(),
        "archive": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.string(),
        "block": pa.binary(),
        "archive": pa.string(),
    }
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcSettings:
    """Blocks over ``segment_bytes`` are segmented. Payloads under ``min_revisit_bytes`` are never deduplicated."""

    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    min_revisit_bytes: int = 100
    gzip_level: int = 1


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(0, len(batch), 256)
        for row in batch[i : i + 256].to_pylist()
    )


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _serialize_page(page: dict, date: str, settings: WarcSettings) -> Iterator[bytes]:
    """Yield a revisit record for a duplicate payload, otherwise a response record and any continuation records."""
    digest = hashlib.sha256(page["payload"]).hexdigest()
    record_id = _make_record_id(date, page["page_id"], digest)
    url = re.sub(
        r"[\x00-\x20\x7F]",
        lambda match: f"%{ord(match[0]):02X}",
        page["url"] or "about:blank",
    )
    common_fields = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
    }
    page_fields = common_fields | {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original_id"] not in (None, page["page_id"]):
        revisit_fields = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(date, page["original_id"], digest),
        }
        yield serialize_record(
            {"WARC-Type": "revisit"} | page_fields | revisit_fields, RESPONSE_HEADER
        )
        return

    block = RESPONSE_HEADER + encode_chunked(page["payload"], settings.chunk_bytes)
    offsets = range(0, len(block), settings.segment_bytes)
    for number, offset in enumerate(offsets, 1):
        fields = {"WARC-Type": "response"} | page_fields
        if number > 1:
            fields = {"WARC-Type": "continuation"} | common_fields
            fields |= {
                "WARC-Record-ID": _make_record_id(record_id, number),
                "WARC-Segment-Origin-ID": record_id,
            }
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = (
                len(block) if number == len(offsets) else None
            )
        yield serialize_record(fields, block[offset : offset + settings.segment_bytes])


def write_warc(
    pages: DataFrame, folder: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Append pages (``page_id``, ``url``, ``html``) to a folder as WARC files and return each new ``archive`` path.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads, the smallest id gets
    the response record and the rest get revisit records. A null or empty URL is written as "about:blank", and spaces
    and control characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Each task writes one
    file, with one gzip member per record; a retried task overwrites only its own file.
    """
    prefix = f"{make_folder(pages.sparkSession, folder)}/{uuid.uuid4().hex}"
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
    df = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(
        F.octet_length("payload") >= settings.min_revisit_bytes
    ).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("pages")
    ).where("pages > 1")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in _batches_to_rows(batches)
            for record in _serialize_page(page, date, settings)
        )
        if (first_record := next(records, None)) is None:
            return
        archive = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.gz"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(archive),
            "WARC-Date": date,
        }
        warcinfo = serialize_record(
            fields | {"Content-Type": "application/warc-fields"},
            b"software: shelfcast\r\n",
        )
        with publish_file(archive) as file:
            for record in chain([warcinfo, first_record], records):
                file.write(gzip.compress(record, settings.gzip_level, mtime=0))
        yield pa.record_batch({"archive": [archive]})

    with_original_id = df.join(
        materialize(duplicates.drop("pages")), "digest", "left"
    ).drop("digest")
    return materialize(with_original_id.mapInArrow(write_partition, "archive string"))


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list ``*.warc`` and ``*.warc.gz`` files, returning their paths in an ``archive`` column."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("archive"))


def _read_raw_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, dict[str, str] | None, bytes]]:
    """Yield (archive, fields, block) per record. On corruption, yield None for fields and skip the rest of the file."""
    for archive in (
        row["archive"] for row in _batches_to_rows(batches) if row["archive"]
    ):
        with open_file(archive) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if archive.endswith(".gz")
                else io.BufferedReader(file)
            )
            try:
                yield from (
                    (archive, fields, block) for fields, block in parse_records(stream)
                )
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield archive, None, b""


def _digest_matches(expected_digest: str, payload: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _decode_record(
    archive: str,
    fields: dict[str, str],
    block: bytes,
    n_segments: int = 1,
    status: str = "ok",
) -> dict:
    payload = None
    if status == "ok" and fields.get("warc-type") != "revisit":
        payload = (
            extract_http_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
        if payload is None:
            status = "broken_http"
        elif not _digest_matches(fields.get("warc-payload-digest", ""), payload):
            status = "wrong_digest"
    return {
        "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "page_id": parse_long(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "segments": n_segments,
        "payload": payload,
        "status": status,
        "archive": archive,
    }


def _read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for archive, fields, block in _read_raw_records(batches):
        if fields is None:
            yield {"status": "corrupt_archive", "archive": archive}
        elif (
            "warc-segment-number" not in fields
            and fields.get("warc-type") != "warcinfo"
        ):
            yield _decode_record(archive, fields, block)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for archive, fields, block in _read_raw_records(batches):
        if fields and "warc-segment-number" in fields:
            origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
            number = parse_long(fields["warc-segment-number"])
            yield {
                "origin": origin,
                "number": number,
                "fields": json.dumps(fields),
                "block": block,
                "archive": archive,
            }


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Reassemble segmented records one at a time. Input must be sorted by ``origin`` and ``number``."""
    for _, segments in groupby(_batches_to_rows(batches), itemgetter("origin")):
        parts, is_consistent = {}, True
        for segment in segments:
            is_consistent &= (
                parts.setdefault(segment["number"], segment)["block"]
                == segment["block"]
            )
        ordered = list(parts.values())
        block = b"".join(part["block"] for part in ordered)
        expected_length = parse_long(
            json.loads(ordered[-1]["fields"]).get("warc-segment-total-length")
        )
        errors = {
            "conflicting_segments": not is_consistent,
            "missing_segment": expected_length is None
            or list(parts) != list(range(1, len(parts) + 1)),
            "wrong_length": expected_length != len(block),
        }
        status = next((error for error, detected in errors.items() if detected), "ok")
        yield _decode_record(
            ordered[0]["archive"],
            json.loads(ordered[0]["fields"]),
            block,
            len(parts),
            status,
        )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read each ``archive`` into one row per record, reassembling segments and skipping ``warcinfo`` records.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``, the number of ``segments``, the
    ``payload`` without HTTP headers or transfer encoding (null for revisits), ``status`` and ``archive``.

    Malformed data is reported in ``status`` instead of failing the job. Valid records are "ok", and "wrong_digest"
    keeps the payload. The other statuses leave it null: "missing_segment", "conflicting_segments", "wrong_length",
    "broken_http", and "corrupt_archive" for the unreadable remainder of a file. Segments are deduplicated;
    unsegmented records are not.
    """
    files = archives.select("archive").repartition(max(archives.count(), 1))
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = files.mapInArrow(
        lambda batches: _rows_to_batches(
            _read_unsegmented_records(batches), _RECORD_SCHEMA
        ),
        schema,
    )
    segments = files.mapInArrow(
        lambda batches: _rows_to_batches(_read_segments(batches), _SEGMENT_SCHEMA),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    ordered = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "archive"
    )
    return unsegmented.unionByName(
        ordered.mapInArrow(
            lambda batches: _rows_to_batches(
                _reassemble_segments(batches), _RECORD_SCHEMA
            ),
            schema,
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``, a struct of all columns of the record that stores each row's payload.

    For a revisit this is the referenced record, or null if it is missing; otherwise it is the record itself. Columns
    from ``read_warc`` other than the ids and type can be dropped or replaced first, which is cheaper than afterwards.
    """
    records = materialize(records.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select("*", F.struct("*").alias("original"))
    revisits = records.where(is_revisit)
    lookup = originals.select(F.col("record_id").alias("refers_to"), "original")
    lookup = lookup.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    return originals.unionByName(
        revisits.join(
            materialize(lookup.dropDuplicates(["refers_to"])), "refers_to", "left"
        )
    )
