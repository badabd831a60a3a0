"""Count tokens with a unigram model, caching the scores of shared word prefixes in a trie."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tickloom.llm.frames import sanitize_text
from tickloom.llm.words import split_words

WORD_START = "▁"
TRIE_NODES = 1_000_000

# Subtracted from the lowest piece score to score out-of-vocabulary characters, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log probability of each non-special piece from a SentencePiece model.

    Unigram models store log probabilities directly. BPE models only store ranks, so probabilities are assigned using
    Zipf's law. Token counts then reflect the most likely segmentation rather than the BPE merge rules.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        id_
        for id_ in range(model.get_piece_size())
        if not any(is_special(id_) for is_special in special_checks)
    ]
    scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], max_trie_nodes: int = TRIE_NODES
) -> DataFrame:
    """Set `n_tokens` to the number of pieces in the most likely segmentation of each `text`.

    Text is split on ASCII whitespace into pre-tokens, each prefixed with `WORD_START`. Out-of-vocabulary characters
    fall back to one token per UTF-8 byte. Ties between segmentations are broken in favor of the longer final piece.
    Null or blank text has 0 tokens. Rows, including duplicates, are processed independently without a shuffle. Other
    columns are preserved.

    Args:
        piece_scores: Log probabilities, for example from `read_piece_scores`.
        max_trie_nodes: Node count at which a task resets its trie, even partway through a very long pre-token. Bounds
            memory usage without affecting results.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        index_pieces_by_suffix(piece_scores)
    )
    unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = ScoredTrie(vocabulary.value, unknown_score, max_trie_nodes)
        for texts in batches:
            totals = []
            for distinct_words, indices, offsets in split_words(texts):
                words = distinct_words.to_numpy(zero_copy_only=False)
                counts = np.array(
                    [trie.insert(WORD_START + word) if word else 0 for word in words],
                    np.int64,
                )
                totals.append(
                    np.diff(np.concatenate(([0], np.cumsum(counts[indices])))[offsets])
                )
            yield pa.array(np.concatenate(totals))

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


def index_pieces_by_suffix(
    piece_scores: Mapping[str, float],
) -> dict[str, list[tuple[int, float]]]:
    """Map each piece prefix to the `(length, score)` of every piece that is a suffix of it, longest first."""
    entries = {piece: (len(piece), score) for piece, score in piece_scores.items()}
    prefixes = {
        "",
        *(piece[: end + 1] for piece in entries for end in range(len(piece))),
    }
    return {
        prefix: [
            entries[prefix[start:]]
            for start in range(len(prefix))
            if prefix[start:] in entries
        ]
        for prefix in prefixes
    }


class ScoredTrie:
    """A trie of pre-tokens in which each node caches the forward score and token count of its prefix.

    Each node also stores its tail: the longest suffix of its text that is a prefix of some piece. The tail identifies
    all pieces ending at the node, so a new node costs one Viterbi step and an existing node needs no recomputation.
    """

    def __init__(
        self,
        suffix_index: Mapping[str, list[tuple[int, float]]],
        unknown_score: float,
        max_nodes: int,
    ) -> None:
        self._endings = suffix_index
        self._unknown_score = unknown_score
        self._max_nodes = max_nodes
        self._shared_tails = {tail: tail for tail in suffix_index}
        self._children: dict[int, int] = {}
        self._scores = array("d", [0.0])
        self._counts = array("q", [0])
        self._tails = [""]

    def __len__(self) -> int:
        return len(self._tails)

    def insert(self, pre_token: str) -> int:
        """Add a pre-token and return the token count at its terminal node."""
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            node = children.get(node << _CODE_POINT_BITS | ord(character))
            if node is None:
                if len(self._tails) >= self._max_nodes:
                    path = self._restart(path)
                node = children[path[-1] << _CODE_POINT_BITS | ord(character)] = (
                    self._extend(path, character)
                )
            path.append(node)
        return self._counts[node]

    def _restart(self, path: list[int]) -> list[int]:
        """Evict all nodes except the root and the suffix of `path` where a piece can still start.

        Returns the new node IDs of that suffix. These nodes are unreachable from the root, so they are only used for
        the pre-token currently being inserted.
        """
        retained_nodes = [0, *path[-len(self._tails[path[-1]]) - 1 :]]
        self._children.clear()
        self._scores = array("d", (self._scores[node] for node in retained_nodes))
        self._counts = array("q", (self._counts[node] for node in retained_nodes))
        self._tails = [self._tails[node] for node in retained_nodes]
        return list(range(1, len(retained_nodes)))

    def _extend(self, path: list[int], character: str) -> int:
        scores, parent = self._scores, path[-1]
        tail = self._tails[parent] + character
        while (pieces := self._endings.get(tail)) is None:
            tail = tail[1:]
        best_score = -math.inf
        predecessor = parent
        n_added = 1
        for length, score in pieces:
            if (candidate_score := scores[path[-length]] + score) > best_score:
                best_score = candidate_score
                predecessor = path[-length]
        is_unknown = not pieces or pieces[-1][0] > 1
        if (
            is_unknown
            and (candidate_score := scores[parent] + self._unknown_score) > best_score
        ):
            best_score = candidate_score
            predecessor = parent
            n_added = len(character.encode())
        scores.append(best_score)
        self._counts.append(self._counts[predecessor] + n_added)
        self._tails.append(self._shared_tails[tail])
        return len(scores) - 1
