"""Spark job for exact substring deduplication of a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tickloom.llm.frames import document_key, materialize, working_tables
from tickloom.llm.suffixes.anchors import ANCHOR_COLUMNS, AnchorFinder
from tickloom.llm.suffixes.buckets import find_repeated_ranges
from tickloom.sources.folders import PersistFn

MIN_REPEAT_BYTES = 400
BUCKET_CONTEXTS = 1024

_BATCH_SIZE = 1024
_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame, window: int = MIN_REPEAT_BYTES, bucket_size: int = BUCKET_CONTEXTS
) -> DataFrame:
    """Remove every byte of `text` covered by a `window`-byte substring that occurs more than once in the corpus.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` (UTF-8 byte offsets `start`
    and exclusive `end`) and the `kept` bytes. Span boundaries may split a multi-byte character. All occurrences are
    removed, including overlapping ones and those within a single document. Matches never cross document boundaries.
    Null text is treated as empty, duplicate rows match each other, and `doc_id` may be null or non-unique. Other
    columns are dropped.

    The result is exact: hashes only determine which suffixes are sorted and how they are bucketed.

    Args:
        bucket_size: Maximum number of distinct contexts sorted together. Larger buckets are split using longer seeds.
    """
    if window < 1 or bucket_size < 1:
        raise ValueError("window and bucket_size must be positive")
    texts = docs.select(
        document_key().alias("key"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
    )
    seed_lengths = sorted({max(window // 3, 1), window - window // 16, window})
    with working_tables(docs.sparkSession) as persist:
        repeated_spans = _find_repeated_spans(
            texts, window, seed_lengths, bucket_size, persist
        )
        spans_by_doc = materialize(
            repeated_spans.groupBy("key").agg(
                array_sort(collect_set(struct("start", "end"))).alias("spans")
            )
        )
    texts_with_spans = texts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = f"doc_id {texts_with_spans.dtypes[0][1]}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, schema)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    seed_lengths: Sequence[int],
    bucket_size: int,
    persist: PersistFn,
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) whose union covers exactly the repeated windows in `texts`.

    Identical contexts are deduplicated and counted before sorting. A passage shared by many documents still produces
    many distinct contexts at its boundaries, so contexts in oversized buckets are searched recursively as separate
    texts with the next seed length. The final seed length equals the window, which leaves one context per bucket.
    """
    seed_length, *longer_seed_lengths = seed_lengths
    occurrences = persist(_find_shared_contexts(texts, window, seed_length, persist))
    copies = F.sum(when(col("stretch") > 0, 2).otherwise(1)).alias("copies")
    contexts = persist(
        occurrences.groupBy("digest", "seed", "lead", "context").agg(copies)
    )
    oversized_buckets = (
        persist(contexts.groupBy("seed").count().filter(col("count") > bucket_size))
        if longer_seed_lengths
        else None
    )

    if oversized_buckets is None or oversized_buckets.isEmpty():
        ranges = _find_repeats_in_buckets(contexts, window, seed_length)
    else:
        contexts_to_rebucket = contexts.join(
            oversized_buckets, "seed", "semi"
        ).withColumnsRenamed({"digest": "key", "context": "text"})
        ranges = (
            _find_repeats_in_buckets(
                contexts.join(oversized_buckets, "seed", "anti"), window, seed_length
            )
            .union(
                _find_repeated_spans(
                    contexts_to_rebucket.select("key", "text"),
                    window,
                    longer_seed_lengths,
                    bucket_size,
                    persist,
                )
            )
            .union(
                contexts_to_rebucket.filter(col("copies") > 1).select(
                    "key", lit(0), F.length("text")
                )
            )
        )
    occurrence_ranges = occurrences.join(persist(ranges), "digest")
    start = col("start") + col("first")
    end = col("start") + col("stretch") + col("last")
    return occurrence_ranges.select("key", start.alias("start"), end.alias("end"))


def _find_shared_contexts(
    texts: DataFrame, window: int, seed_length: int, persist: PersistFn
) -> DataFrame:
    """Return the anchors whose seed occurs more than once, with their `context` and its `digest`."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(window, seed_length)
        for batch in batches:
            blocks = (
                (row_index, block)
                for row_index, text in enumerate(batch["text"])
                for block in finder.anchors(text.as_py())
            )
            while chunk := list(islice(blocks, _BATCH_SIZE)):
                row_indices, anchor_blocks = zip(*chunk)
                keys = batch["key"].take(
                    np.repeat(row_indices, [block.shape[1] for block in anchor_blocks])
                )
                yield pa.record_batch(
                    [keys, *np.hstack(anchor_blocks)], names=["key", *ANCHOR_COLUMNS]
                )

    schema = f"key {texts.dtypes[0][1]}, " + ", ".join(
        f"{name} long" for name in ANCHOR_COLUMNS
    )
    anchors = persist(texts.mapInArrow(find_anchors, schema))
    is_shared = (count("*") > 1) | (F.max("stretch") > 0)
    shared_seeds = persist(
        anchors.groupBy("seed")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("seed")
    )
    grouped_anchors = anchors.join(shared_seeds, "seed", "semi").groupBy("key")
    anchors_by_text = persist(
        grouped_anchors.agg(collect_set(struct(*ANCHOR_COLUMNS)).alias("anchors"))
    )
    contexts = texts.join(anchors_by_text, "key").mapInArrow(
        _extract_contexts, f"{schema}, context binary"
    )
    return contexts.withColumn("digest", unhex(sha2("context", 256)))


def _extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        texts, anchors = batch["text"].to_pylist(), batch["anchors"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
        extents = zip(
            row_indices.tolist(),
            anchors.field("start").to_pylist(),
            anchors.field("length").to_pylist(),
        )
        contexts = [
            texts[row_index][start : start + length]
            for row_index, start, length in extents
        ]
        columns = [batch["key"].take(row_indices), *anchors.flatten(), contexts]
        yield pa.record_batch(columns, names=["key", *ANCHOR_COLUMNS, "context"])


def _find_repeats_in_buckets(
    contexts: DataFrame, window: int, seed_length: int
) -> DataFrame:
    """Return the `digest` of each context with repeated windows and the byte range [`first`, `last`) they cover."""

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            digests, texts, leads, copies = batch["bucket"].flatten().flatten()
            starts, ends = find_repeated_ranges(
                texts.to_pylist(),
                leads.to_numpy(),
                copies.to_numpy(),
                window,
                seed_length,
            )
            yield pa.record_batch(
                [digests, starts, ends], names=["digest", "first", "last"]
            ).filter(ends > 0)

    bucket = collect_list(struct("digest", "context", "lead", "copies")).alias("bucket")
    return (
        contexts.groupBy("seed")
        .agg(bucket)
        .mapInArrow(find_ranges, "digest binary, first long, last long")
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in batch["spans"].to_pylist()
        ]
        deduplicated_texts = list(map(_remove_spans, texts, spans))
        columns = [
            batch["doc_id"],
            list(map(len, texts)),
            pa.array(spans, _SPAN_LIST),
            deduplicated_texts,
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def _merge_spans(sorted_spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_SIZE)
            for start in range(0, len(batch), _BATCH_SIZE)
        )
