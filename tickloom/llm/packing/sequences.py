"""Assign each piece a sequence and an offset using a single packing plan for the whole corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tickloom.llm.frames import unique_column_name, materialize
from tickloom.llm.packing.patterns import BinPattern, plan_bins
from tickloom.llm.packing.pieces import SEQUENCE_TOKENS
from tickloom.operators.records import quote_column_path
from tickloom.session import collect_bounded, parallelism

_SLOT_INT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLOT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _SLOT_INT_COLUMNS), ("dominant", pa.bool_())]
)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces into sequences. Raises ValueError unless every `length` is between 1 and `capacity`.

    Adds `sequence_id` (consecutive from 0), `offset` and `dominant`, which is true for sequences proven optimal by
    dominance reduction and false for those from best fit decreasing. Other columns are preserved, and empty input
    gives empty output. Duplicate rows are packed individually, and pieces of equal length are ordered by a hash.

    Only the length histogram (at most `capacity` rows) is collected to the driver. The packing is therefore as
    tight as on a single machine, while the pieces are shuffled only once.
    """
    pieces = materialize(pieces)
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "lengths of pieces")
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(*plan_bins(histogram, capacity))
    )

    slot_rank = col("rank") - col("first_rank")
    assigned = (
        _rank_within_length(pieces)
        .join(broadcast(slots), "length")
        .filter((slot_rank >= 0) & (slot_rank < col("n_pieces")))
    )
    assignment = struct(
        (
            col("first_sequence") + call_function("div", slot_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_rank % col("per_sequence") * col("length")).alias(
            "offset"
        ),
        "dominant",
    )
    assignment_col = unique_column_name(pieces, "place")
    output_columns = {
        field: col(assignment_col)[field]
        for field in ("sequence_id", "offset", "dominant")
    }
    return (
        assigned.select("row.*", assignment.alias(assignment_col))
        .withColumns(output_columns)
        .drop(assignment_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with its concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", col("ids").cast("string").alias("ids")))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        array_join("pieces.ids", "").cast("binary").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each materialized piece as a `row` struct, with its zero-based `rank` among pieces of equal `length`.

    Salting spreads frequent lengths across all tasks to avoid skew. The row index within each file breaks ties
    between duplicate rows and is stable across retries.
    """
    numeric_columns = (
        col(quote_column_path(field.name))
        for field in pieces.schema
        if isinstance(field.dataType, NumericType)
    )
    metadata = pieces.metadataColumn("_metadata")
    sort_key = struct(
        xxhash64(*numeric_columns, metadata["row_index"]).alias("hash"),
        xxhash64(metadata["file_name"]),
    )
    keyed = pieces.select(
        struct("*").alias("row"), col("length").cast("long"), sort_key.alias("order")
    )
    salted = keyed.withColumn(
        "share", pmod("order.hash", lit(parallelism(pieces.sparkSession)))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    buckets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "share").orderBy("order")) - 1
    )
    rank = col("earlier") + rank_in_bucket
    return salted.join(buckets.hint("shuffle_hash"), ["length", "share"]).select(
        "row", "length", rank.alias("rank")
    )


def _build_slot_table(
    dominant_patterns: list[BinPattern], best_fit_patterns: list[BinPattern]
) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to sequences and offsets.

    Each length adds at most a few patterns, and a pattern has fewer than sqrt(2 * capacity) distinct lengths, so
    the table size has an upper bound that depends only on the capacity.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for index, (contents, n_bins) in enumerate(dominant_patterns + best_fit_patterns):
        offset = 0
        for length, n_per_bin in contents:
            slots.append(
                (
                    length,
                    next_rank[length],
                    n_per_bin * n_bins,
                    n_per_bin,
                    sequence_id,
                    offset,
                    index < len(dominant_patterns),
                )
            )
            next_rank[length] += n_per_bin * n_bins
            offset += n_per_bin * length
        sequence_id += n_bins
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_SCHEMA.names, slot)) for slot in slots], _SLOT_SCHEMA
    )
