"""Language identification using hyperdimensional character trigram profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter maps to a random
bipolar (+1/-1) vector. A trigram vector is the element-wise product of its letter vectors, each rotated by its
position (*binding*). A text profile is the sum of its trigram vectors (*bundling*), and is compared with each
language's prototype by cosine similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from tickloom.llm.frames import unique_column_name, sanitize_text
from tickloom.session import collect_bounded

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
# Unrelated profiles have a cosine similarity near 0, with a standard deviation of 1 / sqrt(DIMENSIONS), about 0.022.
MIN_SCORE = 0.05

# A trigram is packed into a long as three 21-bit code points, with 0 representing any non-letter character.
_SHIFTS = np.array([[42], [21], [0]])
_CODE_MASK = (1 << 21) - 1
_TEXTS_PER_BATCH = 128
_CHARACTERS_PER_STEP = 1 << 19
_TRIGRAMS_PER_BATCH = 512


class LanguageProfiles(NamedTuple):
    """Sorted `languages` and a matrix with one unit-length prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per `lang` from the full `text` of each row. Rows with no language or no letters are ignored.

    Trigrams are weighted by the square root of their count, so frequent words and heavily duplicated texts do not
    dominate. All sums are integers, which makes the result independent of partitioning. Raises ValueError if there
    are more than `MAX_LANGUAGES` languages.
    """

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, rows in _group_by_language(batches):
            weights = np.rint(np.sqrt(rows["count"].to_numpy()))
            vector = _sum_trigram_vectors(
                np.zeros(len(rows), int),
                rows["trigram"].to_numpy(),
                weights,
                (1, dimensions),
            )[0]
            yield pa.record_batch(
                {"lang": [language], "vector": [vector.astype(np.int64)]}
            )

    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partials = totals.mapInArrow(
        compute_partial_profiles, "lang string, vector array<long>"
    ).select("lang", posexplode("vector"))
    sums = partials.groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    vectors = sums.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "value")))["value"]
    )
    profiles = dict(sorted(collect_bounded(vectors, MAX_LANGUAGES, "languages")))
    return LanguageProfiles(
        list(profiles),
        _normalize_rows(
            np.array(list(profiles.values()), float).reshape(-1, dimensions)
        ),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the language whose prototype is nearest to the full `text`, and `score`, its cosine similarity.

    Scores are clipped to [0, 1], and ties are broken by language name. Null texts and texts without letters get
    `UNDETERMINED` and a score of 0, as do all rows if `profiles` is empty. All rows and other columns are preserved,
    and no shuffle is required.
    """
    labels = [*profiles.languages, UNDETERMINED]
    prototypes = profiles.prototypes

    @arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(prototypes))
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if len(prototypes) else 0, _TEXTS_PER_BATCH):
            vectors = compute_text_profiles(
                texts.slice(start, _TEXTS_PER_BATCH), prototypes.shape[1]
            )
            nonzero_rows = np.flatnonzero(vectors.any(axis=1))
            similarities = np.round(
                _normalize_rows(vectors[nonzero_rows]) @ prototypes.T, 9
            )
            label_ids[start + nonzero_rows] = similarities.argmax(axis=1)
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), pa.array(scores)], ["lang_pred", "score"]
        )

    # Mark the UDF nondeterministic so Spark does not push down filters on its result and compute every profile twice.
    predict_udf = nearest_language.asNondeterministic()
    prediction_col = unique_column_name(docs, "guess")
    output_columns = {
        field: col(prediction_col)[field] for field in ("lang_pred", "score")
    }
    return (
        docs.withColumn(prediction_col, predict_udf(sanitize_text()))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text has letters and scores at least `min_score` for a known language."""
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), profiles)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return one row per text: the sum of the vectors of the lowercased trigrams centred on each of its letters."""
    profiles = np.zeros((len(texts), dimensions))
    for row_indices, chunks in _chunk_texts(texts):
        trigram_rows, trigrams, counts = _count_trigrams(row_indices, chunks)
        # Batches are small enough that every sum is exact in float32.
        profiles += _sum_trigram_vectors(
            trigram_rows, trigrams, counts.astype(np.float32), profiles.shape
        )
    return profiles


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's random bipolar vector, derived from a hash to avoid storing or broadcasting a lookup table."""
    random_bytes = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(
        -(-dimensions // 8)
    )
    return (
        np.unpackbits(np.frombuffer(random_bytes, np.uint8), count=dimensions).view(
            np.int8
        )
        * 2
        - 1
    )


def _sum_trigram_vectors(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum weighted trigram vectors by row index. Each distinct trigram's vector is computed only once."""
    unique_trigrams, col_indices = np.unique(trigrams, return_inverse=True)
    alphabet, letter_ids = np.unique(
        unique_trigrams >> _SHIFTS & _CODE_MASK, return_inverse=True
    )
    vectors = np.array(
        [letter_vector(code, shape[1]) for code in alphabet.tolist()]
    ).reshape(-1, shape[1])
    rotated_once = np.roll(vectors, 1, axis=1)
    rotated_twice = np.roll(vectors, 2, axis=1)
    sums = np.zeros(shape, weights.dtype)
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
        first, middle, last = letter_ids[:, start : start + _TRIGRAMS_PER_BATCH]
        batch_indices = np.flatnonzero(
            (col_indices >= start) & (col_indices < start + len(first))
        )
        weight_matrix = np.zeros((shape[0], len(first)), weights.dtype)
        weight_matrix[
            row_indices[batch_indices], col_indices[batch_indices] - start
        ] = weights[batch_indices]
        sums += weight_matrix @ (
            rotated_twice[first] * rotated_once[middle] * vectors[last]
        ).astype(weights.dtype)
    return sums


def _chunk_texts(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Yield size-bounded batches of row indices and text chunks. Chunks have one character of context at each end."""
    row_indices, chunks, n_chars = [], [], 0
    for row_index, text in enumerate(texts):
        padded = f" {text.as_py()} "
        for start in range(0, len(padded) - 2, _CHARACTERS_PER_STEP):
            row_indices.append(row_index)
            chunks.append(padded[start : start + _CHARACTERS_PER_STEP + 2])
            n_chars += len(chunks[-1])
            if n_chars >= _CHARACTERS_PER_STEP:
                yield row_indices, chunks
                row_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield row_indices, chunks


def _count_trigrams(
    row_indices: list[int], chunks: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, trigram) pairs in `chunks` and their counts, as three parallel arrays."""
    codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.int32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    normalized_codes = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_codes.tolist())
    ]
    alphabet = np.unique([0, *normalized_codes])
    code_to_id = np.zeros(unique_codes[-1] + 1, np.int64)
    code_to_id[unique_codes] = np.searchsorted(alphabet, normalized_codes)
    letter_ids = code_to_id[codes]
    base = len(alphabet)
    lengths = np.fromiter(map(len, chunks), np.int64)

    is_middle = letter_ids > 0
    ends = np.cumsum(lengths)
    is_middle[ends - 1] = is_middle[ends - lengths] = False
    keys = (
        (np.repeat(row_indices, lengths)[1:-1] * base + letter_ids[:-2]) * base
        + letter_ids[1:-1]
    ) * base + letter_ids[2:]
    unique_keys, counts = np.unique(keys[is_middle[1:-1]], return_counts=True)
    trigram_rows, *trigram_letter_ids = np.unravel_index(
        unique_keys, (max(row_indices) + 1, base, base, base)
    )
    return (
        trigram_rows,
        (alphabet[np.array(trigram_letter_ids)] << _SHIFTS).sum(axis=0),
        counts,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for _, chunks in _chunk_texts(rows["text"]):
            _, trigrams, counts = _count_trigrams([0] * len(chunks), chunks)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
