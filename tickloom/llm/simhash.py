"""Cluster and drop near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from tickloom.llm.components import connected_components
from tickloom.llm.frames import (
    document_key,
    unique_column_name,
    materialize,
    working_tables,
)
from tickloom.llm.hamming import TILE_ROWS, find_hamming_edges
from tickloom.sources.folders import PersistFn

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long, by per-bit majority vote over the XXH64 hashes of the word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts, and a text with fewer
    than `shingle_words` words is a single shingle. Null or blank text hashes to 0, and tied bits are set to 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprint(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in its connected component.

    Fingerprints share an edge if their Hamming distance is at most `max_distance`; the search is exact. Null and blank
    texts have fingerprint 0 and are clustered like any other. Duplicate rows are preserved. `component_id` is null
    only if every `doc_id` in the component is null. Other columns are dropped.

    Fingerprints are deduplicated before the search, and only ids and fingerprints are shuffled.
    """
    fingerprints = materialize(_fingerprint_documents(docs, shingle_words))
    with working_tables(docs.sparkSession) as persist:
        clustered = _cluster_fingerprints(
            fingerprints, max_distance, tile_rows, persist
        )
        with_canonical_key = clustered.select("fingerprint", "label").join(
            persist(_first_document_per_cluster(clustered)), "label"
        )
        components = materialize(
            with_canonical_key.select(
                "fingerprint", col("key.doc_id").alias("component_id")
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_groups` component, choosing the smallest `doc_id`."""
    key_col = unique_column_name(docs, "key")
    with working_tables(docs.sparkSession) as persist:
        clustered = _cluster_fingerprints(
            _fingerprint_documents(docs, shingle_words),
            max_distance,
            tile_rows,
            persist,
        )
        canonical_keys = materialize(
            _first_document_per_cluster(clustered).select(col("key").alias(key_col))
        )
    # Match the join key types exactly so the join needs no cast and dropDuplicates can reuse its shuffle.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.join(canonical_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int, persist: PersistFn
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document and its connected component `label`."""
    nulls_last = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    distinct = persist(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    labels = connected_components(
        find_hamming_edges(distinct, max_distance, persist, tile_rows), persist
    )
    joined = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("label", coalesce("label", "fingerprint"))


def _first_document_per_cluster(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("label").agg(F.min("first")["key"].alias("key"))
