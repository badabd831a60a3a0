import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, collect_rows
from tests.helpers import frame
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm import jobs, quantised, top_inner_products
from tickloom.llm.search import buckets


def brute_force_top_k(queries, vectors, k, exclude_own_id=False):
    hits = []
    for query_id, query in queries:
        candidates = (
            row for row in vectors if not (exclude_own_id and row[0] == query_id)
        )
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:k], start=1)
        ]
    return sorted(hits)


def search(spark, queries, vectors, k, **options):
    queries_df = with_conflicting_columns(
        frame(spark, "query_id bigint, vector array<bigint>", queries),
        "floor",
        "length",
    )
    vectors_df = with_conflicting_columns(
        frame(spark, "vec_id bigint, vector array<bigint>", vectors), "shard", "band"
    )
    return collect_rows(top_inner_products(queries_df, vectors_df, k, **options))


def generate_clustered_vectors(rng, n_vectors, dimensions, norm_sigma):
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=n_vectors)]
    scales = 100 * rng.lognormal(0, norm_sigma, (n_vectors, 1))
    return (scales * (centres + rng.normal(0, 0.05, (n_vectors, dimensions)))).astype(
        np.int64
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.1, 1.5])
def test_shard_search_is_exact_and_prunes_candidates(monkeypatch, spread_of_lengths):
    vectors = generate_clustered_vectors(
        np.random.default_rng(1), 6000, 16, spread_of_lengths
    )
    ids = np.arange(6000)
    scored_counts = []
    offer = buckets.TopKResults.offer
    monkeypatch.setattr(buckets, "BUCKET_VECTORS", 64)
    monkeypatch.setattr(
        buckets.TopKResults,
        "offer",
        lambda *args: scored_counts.append(args[-1].size) or offer(*args),
    )
    top_k = buckets.search_shard(
        vectors[:100], ids[:100], np.full(100, buckets.NO_SCORE), ids, vectors, 5
    )
    neg_scores = -(vectors[:100] @ vectors.T)
    np.fill_diagonal(neg_scores, np.iinfo(np.int64).max)
    assert np.array_equal(
        top_k.ids, np.argsort(neg_scores, axis=1, kind="stable")[:, :5]
    )
    assert sum(scored_counts) < 0.6 * neg_scores.size


def test_coordinate_pruning_has_no_false_negatives():
    vectors = generate_clustered_vectors(np.random.default_rng(2), 1000, 8, 0)
    vectors = np.rint(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    bucket = buckets.Bucket(np.arange(1000), vectors, np.linalg.norm(vectors, axis=1))
    for direction in vectors[:50] / bucket.lengths[:50, None]:
        candidates = bucket.near_enough(direction, 0.97)
        assert (
            set(np.flatnonzero(vectors @ direction >= 0.97 * bucket.lengths[0]))
            <= set(candidates)
            and len(candidates) < 300
        )


@pytest.mark.parametrize("exclude_own_id", [False, True])
def test_sharded_search_handles_ties_duplicates_zeros_and_negative_scores(
    spark, exclude_own_id
):
    rng = np.random.default_rng(3)
    matrix = np.vstack(
        (
            generate_clustered_vectors(rng, 300, 4, 1),
            rng.integers(-2, 3, (100, 4)),
            np.full((200, 4), 300),
        )
    )
    vectors = [
        *enumerate(rng.permutation(matrix).tolist()),
        (600, [0] * 4),
        (601, [5]),
        (602, []),
        (601, [5]),
    ]
    queries = [*vectors[:602:15], (700, [-1, -1, -1, -1, 9])]
    actual = search(
        spark,
        queries,
        vectors,
        4,
        exclude_own_id=exclude_own_id,
        shard_vectors=50,
        block_queries=16,
    )
    assert actual == brute_force_top_k(queries, vectors, 4, exclude_own_id)


def test_low_norm_vectors_rank_first_when_all_scores_are_negative(spark):
    vectors = [(n, [n + 1]) for n in range(60)]
    assert search(spark, [(0, [-1])], vectors, 2, shard_vectors=8) == [
        (0, 1, 0, -1),
        (0, 2, 1, -2),
    ]


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [(1, [2**30, 0]), (2, [2**30, 1])]
    assert search(spark, [(0, [2**30, 1])], vectors, 5) == [
        (0, 1, 2, 2**60 + 1),
        (0, 2, 1, 2**60),
    ]
    large_vectors = [(0, [2**40]), (1, [3])]
    assert search(spark, large_vectors, large_vectors, 5, exclude_own_id=True) == [
        (0, 1, 1, 3 * 2**40),
        (1, 1, 0, 3 * 2**40),
    ]
    with pytest.raises(Exception, match="64 bits"):
        search(spark, [(0, [2**40])], vectors, 5)


def test_skips_rows_with_nulls_and_handles_empty_input(spark):
    rows = [(None, [9]), (1, None), (2, [9, None]), (3, [1]), (3, [1])]
    assert search(spark, rows, rows, 5) == [(3, 1, 3, 1), (3, 2, 3, 1)]
    assert search(spark, [], rows, 5) == search(spark, rows, [], 5) == []


def test_quantisation_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.001, 0.0039],),
        ([float("nan")],),
        ([1.0, float("-inf")],),
        ([None],),
        (None,),
    ]
    vectors = frame(spark, "x array<float>", rows).select(quantised(col("x"), 256))
    assert [row[0] for row in vectors.collect()] == [
        [128, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, str(sample_dir)),
        jobs.NEAREST_EMBEDDINGS_SQL,
        sample_dir,
    )
