"""Distributed top-k search that cogroups query blocks with vector shards, pruning shards by norm."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.expressions import typed_literal, evaluate_once, finite_or_null
from tickloom.llm.frames import materialize
from tickloom.llm.search.buckets import NO_SCORE, search_shard
from tickloom.session import collect_bounded

SHARD_VECTORS = 32_768
BLOCK_QUERIES = 16_384

# Within a band, norms differ by less than this factor.
_BAND_RATIO = 1.1
_MAX_BANDS = math.ceil(math.log(2.0**128, _BAND_RATIO))


class _NormBand(NamedTuple):
    """The vectors in one norm range. `start` is their offset when bands are sorted by descending norm."""

    number: int
    start: int
    size: int
    longest: float


def quantised(vector: Column, scale: int) -> Column:
    """Quantise components as `floor(scale * x)` in double precision; null if the vector or any `x` is null or non-finite."""
    is_valid = forall(vector, lambda x: finite_or_null(x).isNotNull())
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the exact top `k` inner products for each query: `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` has `query_id` and `vector`, and `vectors` has `vec_id` and `vector`. Vectors are integer arrays; other
    columns are dropped. Ties are broken by the smaller `vec_id`, and a query with fewer than `k` candidates returns
    them all. Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. Duplicate vectors
    are separate candidates; queries are deduplicated by id, keeping the smallest vector. The job fails if a score
    overflows 64 bits.

    Vectors are sharded by descending norm. Searching the first shard gives each query a minimum score, and the query
    is then sent only to shards with norms large enough to reach it. A task holds about `shard_vectors` vectors and
    `block_queries` queries, even if many are identical; lower both for high-dimensional vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distinct_queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize(distinct_queries.withColumn("length", _vector_norm()))
    vectors = _filter_valid_vectors(vectors, "vec_id").withColumn(
        "length", _vector_norm()
    )
    vectors = vectors.withColumn("band", floor(log(_BAND_RATIO, col("length") + 1)))
    bands = _compute_norm_bands(vectors)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    band_table = typed_literal(
        [band._asdict() for band in bands],
        "array<struct<number: long, start: long, size: long, longest: double>>",
    )
    vector_band = get(
        F.filter(band_table, lambda band: band["number"] == col("band")), 0
    )
    position = vector_band["start"] + pmod(xxhash64("vec_id"), vector_band["size"])
    shards = vectors.select(
        "vec_id", "vector", floor(position / shard_vectors).alias("shard")
    )
    blocks = queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int")
    )

    def search(probes: DataFrame, shard_filter: Column) -> DataFrame:
        block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
        return _search_shards(
            probes,
            shards.filter(shard_filter).withColumn("block", block_ids),
            k,
            exclude_own_id,
        )

    initial_probes = blocks.withColumns(
        {"shard": lit(0).cast("long"), "floor": lit(None).cast("long")}
    )
    initial_hits = materialize(search(initial_probes, col("shard") == 0))
    min_scores = initial_hits.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    n_shards = ceil(_count_candidate_vectors(band_table) / shard_vectors)
    pending_queries = materialize(
        blocks.join(min_scores, "query_id", "left")
        .withColumn("n_shards", n_shards)
        .filter("n_shards > 1")
    )
    max_shards = pending_queries.agg(F.max("n_shards")).first()[0] or 1
    probes = pending_queries.withColumn(
        "shard", explode(sequence(lit(1), col("n_shards") - 1))
    )
    hits = initial_hits.union(search(probes, col("shard").between(1, max_shards - 1)))

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(
        col(id_column).cast("long"),
        evaluate_once({"vector": col("vector").cast("array<long>")}),
    )
    return typed.filter(
        col(id_column).isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _vector_norm() -> Column:
    return sqrt(
        aggregate("vector", lit(0.0), lambda total, x: total + x.cast("double") * x)
    )


def _compute_norm_bands(vectors: DataFrame) -> list[_NormBand]:
    summary = vectors.groupBy("band").agg(count("*"), F.max("length"))
    bands, start = [], 0
    for band_id, size, max_norm in sorted(
        collect_bounded(summary, _MAX_BANDS, "bands of length"), reverse=True
    ):
        bands.append(_NormBand(band_id, start, size, max_norm))
        start += size
    return bands


def _count_candidate_vectors(band_table: Column) -> Column:
    """Count the vectors in bands whose Cauchy-Schwarz bound meets the query's minimum score (`floor`)."""

    def add_band(total: Column, band: Column) -> Column:
        is_pruned = col("length") * band["longest"] * (1 + 1e-9) < col("floor")
        return when(is_pruned, total).otherwise(total + band["size"])

    return aggregate(band_table, lit(0).cast("long"), add_band)


def _search_shards(
    probes: DataFrame, shards: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Return the top `k` hits for each (query, shard) pair in `probes`."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.empty((3, 0), np.int64)
        if block.num_rows and shard.num_rows:
            query_ids = block["query_id"].to_numpy()
            min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
            n_dims = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
            query_matrix = _to_matrix(block["vector"], n_dims)
            vector_matrix = _to_matrix(shard["vector"], n_dims)
            excluded_ids = query_ids if exclude_own_id else None
            top_k = search_shard(
                query_matrix,
                excluded_ids,
                min_scores,
                shard["vec_id"].to_numpy(),
                vector_matrix,
                k,
            )
            hits = np.nonzero(top_k.scores != NO_SCORE)
            results = np.array(
                [query_ids[hits[0]], top_k.ids[hits], top_k.scores[hits]]
            )
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    blocks = probes.select("shard", "block", "query_id", "vector", "floor").groupBy(
        "shard", "block"
    )
    cogrouped = blocks.cogroup(shards.groupBy("shard", "block"))
    return cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
