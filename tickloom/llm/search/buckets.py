"""Search one shard of integer vectors for one block of queries, processing buckets in descending norm order.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product" (2015). A query's
*local threshold* is its current k-th best score divided by the product of its norm and the bucket's largest norm: the
minimum cosine similarity a vector in that bucket needs to enter the top k. It determines the pruning strategy.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

BUCKET_VECTORS = 1024
# At or above this local threshold, per-coordinate bounds are selective enough to justify the index lookups.
COORDINATE_THRESHOLD = 0.9
NO_SCORE = np.iinfo(np.int64).min

_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 256
# Relax every bound by much more than the rounding error so that ties are never pruned.
_TOLERANCE = 1e-6
_DOUBLE_EXACT_LIMIT = 2.0**52
_MAX_SCORE = 2.0**63 * (1 - _TOLERANCE)


class TopKResults:
    """The running top `k` scores and vector ids for each query, sorted by descending score, then by id."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self._floors = min_scores
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def thresholds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter each query's top k."""
        return np.maximum(self.scores[query_indices, -1], self._floors[query_indices])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a matrix of exact `scores` into the top k. Rows correspond to `query_indices` and columns to `ids`."""
        k = self.scores.shape[1]
        min_scores = self.thresholds(query_indices)
        if len(ids) > k and (is_unbounded := min_scores == NO_SCORE).any():
            min_scores[is_unbounded] = np.partition(scores[is_unbounded], -k, axis=1)[
                :, -k
            ]
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        updated_queries = np.unique(query_indices[rows])
        all_queries = np.concatenate(
            (np.repeat(updated_queries, k), query_indices[rows])
        )
        all_scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[rows, columns])
        )
        all_ids = np.concatenate((self.ids[updated_queries].ravel(), ids[columns]))
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


class Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lengths = norms

    def long_enough(self, cosine: float) -> slice:
        """Prune by norm: select the vectors that would meet the local threshold if perfectly aligned with the query."""
        return slice(np.count_nonzero(self.lengths >= cosine * self.lengths[0]))

    def near_enough(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Prune by coordinate: select the vectors whose directions are feasible in the query's largest coordinates.

        The angle between two directions bounds the difference between their angles to any axis.
        """
        order, angles = self._sorted_angles
        max_angle = np.arccos(cosine) + _TOLERANCE
        focus_axes = np.argsort(np.abs(direction))[-_FOCUS_COORDINATES:]
        n_feasible = np.zeros(len(self.ids), int)
        for axis, angle in zip(
            focus_axes, np.arccos(direction[focus_axes].clip(-1, 1))
        ):
            start, end = np.searchsorted(
                angles[axis], (angle - max_angle, angle + max_angle)
            )
            n_feasible[order[axis, start:end]] += 1
        return np.flatnonzero(n_feasible[self.long_enough(cosine)] == len(focus_axes))

    @cached_property
    def _sorted_angles(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-axis index of the vectors sorted by their angle to that axis. Built lazily, for buckets that need it."""
        angles = np.arccos((self.vectors.T / np.maximum(self.lengths, 1)).clip(-1, 1))
        order = np.argsort(angles, axis=1)
        return order, np.take_along_axis(angles, order, axis=1)


def search_shard(
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    min_scores: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> TopKResults:
    """Find each query's top `k` `vectors` that meet its minimum score, skipping its excluded id."""
    top_k = TopKResults(min_scores, k)
    all_queries = np.arange(len(queries))
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    score_bound = query_norms.max() * norms.max()
    if score_bound < _DOUBLE_EXACT_LIMIT:
        queries, vectors = queries.astype(float), vectors.astype(float)

    def score_candidates(
        query_indices: np.ndarray, bucket: Bucket, candidates: slice | np.ndarray
    ) -> None:
        query_matrix = queries[query_indices]
        vector_matrix = bucket.vectors[candidates].T
        scores = (query_matrix @ vector_matrix).astype(np.int64)
        is_excluded = (
            np.False_
            if excluded_ids is None
            else excluded_ids[query_indices, None] == bucket.ids[candidates]
        )
        if score_bound >= _MAX_SCORE and np.any(
            (np.abs(query_matrix.astype(float) @ vector_matrix) >= _MAX_SCORE)
            & ~is_excluded
        ):
            raise OverflowError("a score does not fit in 64 bits")
        scores[is_excluded] = NO_SCORE
        top_k.offer(query_indices, bucket.ids[candidates], scores)

    norm_order = np.lexsort((ids, -norms))
    for start in range(0, len(ids), BUCKET_VECTORS):
        members = norm_order[start : start + BUCKET_VECTORS]
        bucket = Bucket(ids[members], vectors[members], norms[members])
        cosines = (
            top_k.thresholds(all_queries)
            / np.maximum(query_norms * bucket.lengths[0], 1)
            - _TOLERANCE
        )

        # Batch queries with similar thresholds, since they scan roughly the same part of the bucket.
        low_threshold_queries = np.argsort(cosines)[
            : np.count_nonzero(cosines < COORDINATE_THRESHOLD)
        ]
        for batch_start in range(0, len(low_threshold_queries), _QUERY_BATCH_SIZE):
            query_indices = low_threshold_queries[
                batch_start : batch_start + _QUERY_BATCH_SIZE
            ]
            score_candidates(
                query_indices, bucket, bucket.long_enough(cosines[query_indices[0]])
            )
        for query_index in np.flatnonzero(
            (cosines >= COORDINATE_THRESHOLD) & (cosines <= 1)
        ):
            candidates = bucket.near_enough(
                queries[query_index] / max(query_norms[query_index], 1),
                cosines[query_index],
            )
            if len(candidates):
                score_candidates(np.array([query_index]), bucket, candidates)
    return top_k
