"""Write pages to WARC archives with payload deduplication."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
)

from tickloom.llm.frames import freeing_shuffles, working_tables
from tickloom.llm.warc.framing import (
    encode_digest,
    build_http_response,
    encode_gzip_record,
)
from tickloom.sources.folders import PersistFn, UniqueFolder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\s\x00-\x1f\x7f]")
_PAGES_PER_BATCH = 1024


class ArchiveLayout(NamedTuple):
    """Archive size limits. Each file holds at most `segment_bytes * records_per_file` bytes of record blocks.

    Attributes:
        segment_bytes: Maximum block size; must be under 8 MiB. Larger responses are split using continuation records.
        chunk_bytes: Chunk size for HTTP chunked transfer encoding.
    """

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 8192


def write_archives(
    pages: DataFrame,
    parent_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> str:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder under `parent_dir`.

    Returns the folder path. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    smallest `page_id` is written as a response and the rest, including duplicate rows, as revisits. Smaller payloads
    are always written as responses. Null `html` is treated as empty, a null `url` becomes `about:blank`, and a null
    `page_id` sorts last. Whitespace and control characters in URLs are percent-encoded. Other columns are ignored,
    and empty input produces no records.

    Spark's built-in writer commits the files, so any Spark-supported file system works and task retries do not create
    duplicates.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                captures = batch.slice(start, _PAGES_PER_BATCH).to_pylist()
                members = [
                    _member_to_line(member)
                    for capture in captures
                    for member in _encode_gzip_members(capture, date, layout)
                ]
                yield pa.record_batch({"member": members})

    folder = UniqueFolder(pages.sparkSession, parent_dir, "warc-")
    with working_tables(pages.sparkSession) as persist, freeing_shuffles(
        pages.sparkSession
    ):
        members = _build_captures(pages, min_revisit_bytes, persist).mapInArrow(
            encode_batches, "member binary"
        )
        writer = members.select(col("member").cast("string")).write
        writer.options(lineSep="\0", maxRecordsPerFile=layout.records_per_file).text(
            folder.path
        )
    folder.change_suffix(".txt", ".warc.gz")
    return folder.path


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing NUL byte, which Spark's text writer restores as the line separator.

    A gzip member always ends in NUL when its uncompressed size is under 16 MiB.
    """
    if member[-1]:
        raise ValueError("a record must be shorter than 16 MiB; use smaller segments")
    return member[:-1]


def _build_captures(
    pages: DataFrame, min_revisit_bytes: int, persist: PersistFn
) -> DataFrame:
    """Build one row per record with its `page`, `record_id`, and either its `payload` or the `original` it revisits.

    Revisits are matched to originals by digest. Payloads are shuffled only for the join that attaches them. The join
    key identifies the page, which avoids skew even when a third of the pages share the same payload.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").isNull().alias("has_no_id"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    digests = pages.select(
        page.alias("page"),
        unhex(sha1(payload)).alias("sha1"),
        length(payload).alias("size"),
    )
    page_counts = persist(digests.groupBy("page", "sha1", "size").count())
    dedup_candidates = page_counts.filter(col("size") >= min_revisit_bytes)
    originals = persist(
        dedup_candidates.groupBy("page.content").agg(F.min("page").alias("original"))
    )

    pages_with_originals = page_counts.withColumn("content", col("page.content")).join(
        originals, "content", "left"
    )
    occurrences = pages_with_originals.withColumn(
        "repeat", explode(sequence(lit(1), "count"))
    )
    is_response = col("original").isNull() | (
        (col("original") == col("page")) & (col("repeat") == 1)
    )
    metadata_columns = [
        "page",
        "sha1",
        _record_id(col("page"), col("repeat")).alias("record_id"),
    ]
    page_key = _record_id(col("page"), lit(1)).alias("page_key")
    payloads = pages.select(page.alias("page"), payload.alias("payload")).select(
        page_key, "payload"
    )
    response_metadata = occurrences.filter(is_response).select(
        *metadata_columns, page_key
    )
    responses = response_metadata.join(
        payloads.dropDuplicates(["page_key"]), "page_key"
    ).drop("page_key")
    original_id = _record_id(col("original"), lit(1)).alias("original_id")
    revisits = occurrences.filter(~is_response).select(
        *metadata_columns, "original", original_id
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _record_id(page: Column, occurrence_number: Column) -> Column:
    return md5(concat_ws(" ", occurrence_number, to_json(page)))


def _encode_gzip_members(
    capture: dict[str, Any], date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = uuid.UUID(capture["record_id"], version=3)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(capture["page"]["url"]),
    }
    capture_fields = {
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "WARC-Page-ID": capture["page"]["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_digest(capture['sha1'])}",
    }
    if capture["original"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.UUID(capture['original_id'], version=3).urn}>",
            "WARC-Refers-To-Target-URI": _escape_uri(capture["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield encode_gzip_record(
            {"WARC-Type": "revisit", **capture_fields, **revisit_fields}, b""
        )
        return

    block = build_http_response(capture["payload"], layout.chunk_bytes)
    first_segment, *continuations = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    response_fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Segment-Number": 1 if continuations else None,
    }
    yield encode_gzip_record(
        {"WARC-Type": "response", **capture_fields, **response_fields}, first_segment
    )
    for segment_number, segment in enumerate(continuations, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield encode_gzip_record(continuation_fields, segment)


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
