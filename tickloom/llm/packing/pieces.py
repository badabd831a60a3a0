"""Tokenise documents and split the token ids into pieces that each fit in a sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickloom.llm.frames import sanitize_text
from tickloom.llm.words import split_words

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_MAX_CACHED_WORDS = 2_000_000
_CACHED_BYTES = 128 << 20
_WORDS_PER_CALL = 512
_CHUNKS_PER_BATCH = 1024


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (packed
    little-endian uint32). A null or empty text yields one piece containing only `eos_id`. Each row is treated as a
    separate document, regardless of `doc_id`. Other columns are dropped. No shuffle is required.

    Args:
        tokenizer_path: Path to a `tokenizers` file. It only needs to exist on the driver.
        by_word: Encode each distinct word once per worker. Several times faster, but only correct for tokenizers
            that discard whitespace and never produce tokens spanning it.
    """
    # Workers keep a broadcast value while their tasks use it, so an encoder cached in it is reused across tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = (_CachedWordEncoder if by_word else _Encoder)(
                broadcast.value["definition"]
            )
        for batch in batches:
            pieces = _iter_chunks(
                broadcast.value["encoder"].encode(batch["text"]), capacity, eos_id
            )
            while piece_batch := list(islice(pieces, _CHUNKS_PER_BATCH)):
                row_indices, piece_indices, starts, lengths, ids = map(
                    list, zip(*piece_batch)
                )
                columns = [
                    batch["doc_id"].take(row_indices),
                    pa.array(piece_indices, pa.int32()),
                    starts,
                    lengths,
                    ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenise_partition,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def _iter_chunks(
    documents: Iterator[bytes], capacity: int, eos_id: int
) -> Iterator[tuple[int, int, int, int, bytes]]:
    for row_index, encoded in enumerate(documents):
        ids = encoded + pack("<I", eos_id)
        for piece_index, start in enumerate(range(0, len(ids) // _ID_BYTES, capacity)):
            piece = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
            yield row_index, piece_index, start, len(piece) // _ID_BYTES, piece


class _Encoder:
    """Encodes texts as packed token ids."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, and every extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (self._ids(text.as_py()).tobytes() for text in texts)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


class _CachedWordEncoder(_Encoder):
    """Caches token ids per word. The cache also has a byte limit, as scripts without spaces produce very long words."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        # Words never contain newlines, so a special newline token can delimit many words in one tokenizer call.
        self._tokenizer.add_special_tokens(["\n"])
        self._break_id = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._n_cached = 0

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for unique_words, indices, offsets in split_words(texts):
            cache_indices = self._learn(unique_words.cast(pa.string()))
            ids_per_text = pa.ListArray.from_arrays(
                offsets, self._word_ids.take(cache_indices[indices])
            )
            yield from pc.binary_join(ids_per_text, b"").to_pylist()

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode uncached `words` and return the cache index of every word. The newest entries are evicted first."""
        cached_words = self._words[: self._n_cached]
        cached_ids = self._word_ids[: self._n_cached]
        # Look up the many cached words in the few input words to keep the hash table small.
        input_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([cached_words, new_words])
        self._word_ids = pa.concat_arrays(
            [cached_ids, *map(self._ids_of_each, batches)]
        )
        if self._words.nbytes + self._word_ids.nbytes <= _CACHED_BYTES:
            self._n_cached = min(len(self._words), _MAX_CACHED_WORDS)
        return cache_indices

    def _ids_of_each(self, words: pa.Array) -> pa.Array:
        ids = self._ids("\n".join(words.to_numpy(zero_copy_only=False)) + "\n")
        is_delimiter = ids == self._break_id
        end_offsets = _ID_BYTES * (np.flatnonzero(is_delimiter) - np.arange(len(words)))
        buffers = [
            None,
            pa.py_buffer(np.append(0, end_offsets).astype(np.int32)),
            pa.py_buffer(ids[~is_delimiter]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
