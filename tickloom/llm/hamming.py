"""Find 64-bit fingerprints within a small Hamming distance of each other using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012). Fingerprints are
split into segments, each with its own hash table. Similar fingerprints are nearly identical in at least one segment,
so probing a small Hamming ball in each table finds them. A `cell` is the hash bucket for one segment value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.functions.expressions import typed_literal
from tickloom.llm.components import to_star_edges
from tickloom.sources.folders import PersistFn

TILE_ROWS = 50_000

_BITS = 64
_PAIRS_PER_BATCH = 1 << 19


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most `radius` bits."""
        flips = (
            combinations(range(self.width), n_bits) for n_bits in range(self.radius + 1)
        )
        return [sum(1 << bit for bit in bits) for choices in flips for bits in choices]

    def outer_masks(self, max_distance: int) -> list[int]:
        """Split the bits outside this segment into masks so that any pair within `max_distance` matches on one."""
        outer_bits = [
            bit
            for bit in range(_BITS)
            if not self.shift <= bit < self.shift + self.width
        ]
        return [
            sum(1 << bit for bit in outer_bits[i :: max_distance + 1])
            for i in range(max_distance + 1)
        ]


def plan_segments(max_distance: int) -> list[Segment]:
    """Return the widest segments with search radius 0 or 1 that still find every pair within `max_distance`."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_segments = max(max_distance // 2 + 1, 2)
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    n_exact = 2 * n_segments - max_distance - 1
    return [
        Segment(low, high - low, int(i >= n_exact))
        for i, (low, high) in enumerate(pairwise(bounds))
    ]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    persist: PersistFn,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connectivity as all distinct fingerprint pairs within `max_distance`.

    Each task verifies its candidates' full Hamming distance and reduces the matches to a spanning forest, so a dense
    cluster yields about one edge per member. Buckets with more than `tile_rows` rows are split across tasks.
    """
    segments = plan_segments(max_distance)
    outer_masks = np.array(
        [segment.outer_masks(max_distance) for segment in segments], np.uint64
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _rebatch_by_tile(batches):
            forest = np.empty((2, 0), np.uint64)
            for pairs in _iter_candidate_pairs(matrix, outer_masks):
                distances = np.bitwise_count(pairs[0] ^ pairs[1])
                forest = to_star_edges(
                    np.hstack(
                        (
                            forest,
                            pairs[:, (distances > 0) & (distances <= max_distance)],
                        )
                    )
                )
            yield pa.record_batch(
                list(forest.astype(np.int64)), names=["left", "right"]
            )

    tiled = _tile_skewed_buckets(
        _generate_probes(fingerprints, segments), tile_rows, persist
    )
    partitioned = tiled.repartition("table", "tile").sortWithinPartitions(
        "table", "tile"
    )
    return partitioned.mapInArrow(build_edges, "left long, right long")


def _generate_probes(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Emit one row per fingerprint and probed bucket; `is_entry` marks the bucket at the center of each Hamming ball.

    Each pair only needs to be found in one direction, so only the lower half of each ball is probed.
    """
    specs = [
        {
            "table": table,
            "shift": segment.shift,
            "mask": (1 << segment.width) - 1,
            "flip": flip,
        }
        for table, segment in enumerate(segments)
        for flip in segment.ball()
    ]
    spec_cols = inline(
        typed_literal(
            specs, "array<struct<table: tinyint, shift: int, mask: long, flip: long>>"
        )
    )
    center = expr("shiftrightunsigned(fingerprint, shift) & mask")
    bucket = center.bitwiseXOR(col("flip"))
    probes = fingerprints.select("fingerprint", spec_cols).filter(bucket <= center)
    return probes.select(
        "table",
        bucket.alias("cell"),
        "fingerprint",
        (col("flip") == 0).alias("is_entry"),
    )


def _tile_skewed_buckets(
    probes: DataFrame, tile_rows: int, persist: PersistFn
) -> DataFrame:
    """Split each skewed bucket into shards, and replicate rows so that every pair of shards has its own `tile`."""
    sizes = probes.groupBy("table", "cell").agg(
        count("*").alias("size"), F.max("is_entry").alias("has_entry")
    )
    n_shards = ceil(col("size") / tile_rows).alias("n_shares")
    skewed_buckets = persist(
        sizes.filter(col("size") > tile_rows).select(
            "table", "cell", "has_entry", n_shards
        )
    )
    joined = probes.join(skewed_buckets, ["table", "cell"], "left").fillna(
        {"n_shares": 1, "has_entry": True}
    )
    replicated = joined.filter("has_entry").withColumn(
        "other", explode(sequence(lit(0), col("n_shares") - 1))
    )
    shard_id = pmod(xxhash64("fingerprint"), "n_shares")
    tile = xxhash64("cell", least(shard_id, "other"), greatest(shard_id, "other"))
    return replicated.select("table", tile.alias("tile"), "fingerprint", "is_entry")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert sorted batches into matrices (one row per input column) without splitting a tile across matrices."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        matrix = np.hstack(
            (pending, [column.cast(pa.int64()).to_numpy() for column in batch.columns])
        )
        last_tile_start = np.argmax(
            (matrix[0] == matrix[0, -1]) & (matrix[1] == matrix[1, -1])
        )
        yield matrix[:, :last_tile_start]
        pending = matrix[:, last_tile_start:]
    yield pending


def _iter_candidate_pairs(
    matrix: np.ndarray, outer_masks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded batches that pair each probe with the entries in its tile that match it on an outer mask."""
    tables, tiles, fingerprints, is_entry = matrix
    fingerprints = fingerprints.astype(np.uint64)
    entries = np.flatnonzero(is_entry)
    for masks in outer_masks.T:
        keys = tiles.astype(np.uint64) ^ (fingerprints & masks[tables])
        sorted_entries = entries[np.argsort(keys[entries])]
        starts, ends = (
            np.searchsorted(keys[sorted_entries], keys, side)
            for side in ("left", "right")
        )
        cumulative_counts = np.cumsum(ends - starts)
        n_pairs = int(cumulative_counts[-1]) if len(cumulative_counts) else 0
        for offset in range(0, n_pairs, _PAIRS_PER_BATCH):
            pair_idx = np.arange(offset, min(offset + _PAIRS_PER_BATCH, n_pairs))
            probe_idx = np.searchsorted(cumulative_counts, pair_idx, "right")
            yield fingerprints[
                [
                    probe_idx,
                    sorted_entries[
                        ends[probe_idx] - (cumulative_counts[probe_idx] - pair_idx)
                    ],
                ]
            ]
