"""Read WARC archives: reassemble segments, decode chunked payloads, verify digests and resolve revisits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.frames import materialize
from tickloom.llm.warc.framing import (
    FramingError,
    extract_http_payload,
    payload_digest,
    split_records,
)

# `data` holds the raw block for a segment, or the payload for a complete record.
_RECORD_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in (
                "file",
                "record_id",
                "record_type",
                "url",
                "refers_to_id",
                "origin_id",
            )
        ),
        *(
            (name, pa.int64())
            for name in ("page_id", "segment", "total_length", "payload_bytes")
        ),
        *(
            (name, pa.string())
            for name in ("content_type", "stated_digest", "payload_digest", "problem")
        ),
        ("data", pa.binary()),
    ]
)
_CAPTURE_TYPES = ("response", "resource", "revisit")
_RECORDS_PER_BATCH = 512
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_BASE32_SHA1 = re.compile(r"SHA1:([A-Z2-7]{32})")


def read_archives(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per response, resource or revisit record.

    The columns are `file`, `record_id`, `record_type`, `page_id`, `url`, `refers_to` (the `page_id` of a revisit's
    original), `payload`, `payload_bytes`, `payload_digest` (base32 SHA-1) and `problem`. A record's segments may be
    spread across files, out of order or duplicated. Revisits get the payload of their original record.

    Corrupt records are reported, never skipped: `payload` is null and `problem` is one of `missing segment`,
    `wrong total length`, `no end of HTTP header`, `bad chunk framing`, `wrong digest` or `missing original`. A file
    that cannot be fully parsed yields the records before the error, followed by a `damaged archive` row.

    Each task loads one file at a time, and files are limited to 2 GB. Only segment blocks are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = materialize(
        files.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))
    )
    is_segment = col("origin_id").isNotNull()
    reassembled = _reassemble_segments(records.where(is_segment)).mapInArrow(
        _decode_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    decoded_records = (
        records.where(~is_segment)
        .union(materialize(reassembled))
        .withColumnRenamed("data", "payload")
    )
    captures = decoded_records.where(
        col("record_type").isin(*_CAPTURE_TYPES) | col("problem").isNotNull()
    )
    return _resolve_revisits(captures)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate and concatenate the segments of each `origin_id` in order. Each group holds only one record."""
    sorted_segments = sort_array(
        collect_set(struct("segment", col("data").cast("string").alias("data")))
    )
    groups = segments.groupBy("origin_id").agg(
        sorted_segments.alias("parts"),
        min_by(
            struct(*(name for name in _RECORD_SCHEMA.names if name != "data")),
            "segment",
        ).alias("first"),
        max_by("total_length", "segment").alias("stated_length"),
    )
    block = array_join("parts.data", "").cast("binary")
    has_missing_segment = (
        col("parts.segment") != sequence(lit(1), size("parts"))
    ) | col("stated_length").isNull()
    problem = when(has_missing_segment, "missing segment").when(
        length(block) != col("stated_length"), "wrong total length"
    )
    record = col("first").withField("problem", problem).withField("data", block)
    return groups.select(record.alias("record")).select("record.*")


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    metadata_columns = ["file", "record_id", "record_type", "page_id", "url"]
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit).select(*metadata_columns, "refers_to_id")
    valid_captures = captures.where(col("payload_digest").isNotNull())
    candidates = valid_captures.select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    referenced_ids = materialize(revisits.select("refers_to_id").distinct())
    originals = materialize(
        candidates.join(referenced_ids, "refers_to_id", "semi").dropDuplicates(
            ["refers_to_id"]
        )
    )

    problem = when(col("payload_digest").isNull(), "missing original").alias("problem")
    resolved = revisits.join(originals, "refers_to_id", "left").select(
        *metadata_columns, "refers_to", *payload_columns, problem
    )
    null_refers_to = lit(None).cast("long").alias("refers_to")
    return (
        captures.where(~is_revisit)
        .select(*metadata_columns, null_refers_to, *payload_columns, "problem")
        .union(resolved)
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            records = _parse_archive(path.as_py(), content.as_py())
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_decode_record, batch.to_pylist())), _RECORD_SCHEMA
        )


def _parse_archive(path: str, archive: bytes) -> Iterator[dict[str, Any]]:
    try:
        for fields, block in split_records(archive):
            record = {
                "file": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "refers_to_id": fields.get("warc-refers-to"),
                "page_id": _parse_int64(fields.get("warc-page-id", "")),
                "segment": _parse_int64(fields.get("warc-segment-number", "")),
                "total_length": _parse_int64(
                    fields.get("warc-segment-total-length", "")
                ),
                "content_type": fields.get("content-type", ""),
                "stated_digest": fields.get("warc-payload-digest", ""),
                "problem": None,
                "data": block,
            }
            if record["segment"] is None:
                yield _decode_record(record)
            else:
                yield {
                    **record,
                    "origin_id": fields.get(
                        "warc-segment-origin-id", record["record_id"] or path
                    ),
                }
    except FramingError as error:
        yield {"file": path, "problem": str(error)}


def _decode_record(record: dict[str, Any]) -> dict[str, Any]:
    """Replace a complete record's block with its decoded, verified payload."""
    if record["problem"] or record["record_type"] not in ("response", "resource"):
        return {**record, "data": None}
    try:
        is_http = record["content_type"].lower().startswith("application/http")
        payload = extract_http_payload(record["data"]) if is_http else record["data"]
    except FramingError as error:
        return {**record, "data": None, "problem": str(error)}
    digest = payload_digest(payload)
    stated_digest_match = _BASE32_SHA1.fullmatch(record["stated_digest"].upper())
    if stated_digest_match and stated_digest_match[1] != digest:
        return {**record, "data": None, "problem": "wrong digest"}
    return {
        **record,
        "data": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
