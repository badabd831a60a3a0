import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tickloom.llm import jobs, remove_repeats
from tickloom.llm.suffixes.anchors import AnchorFinder
from tickloom.llm.suffixes.sorting import deep_shallow_sort


def brute_force_dedup(texts, window):
    """Yield the byte length, removed spans and retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, window, ids=None, **options):
    ids = ids or list(range(len(texts)))
    rows = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, texts, ids), "start"),
        window,
        **options,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in rows
    )
    assert actual == Counter(
        (doc_id, *result)
        for doc_id, result in zip(ids, brute_force_dedup(texts, window))
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=9).map(str.encode), max_size=40),
    st.integers(0, 10),
)
def test_sort_returns_sorted_indices_and_common_prefix_lengths(strings, shallow_depth):
    result = list(deep_shallow_sort(strings, shallow_depth))
    expected = sorted(strings)
    assert sorted(index for index, _ in result) == list(range(len(strings)))
    assert [strings[index] for index, _ in result] == expected
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert [prefix_length for _, prefix_length in result] == [-1, *prefix_lengths][
        : len(strings)
    ]


def test_sort_handles_nested_prefixes_beyond_recursion_limit():
    strings = [b"a" * length for length in range(1500, 0, -1)]
    assert [index for index, _ in deep_shallow_sort(strings)] == list(
        range(1499, -1, -1)
    )


def test_periodic_text_has_few_anchors():
    assert (
        np.hstack(list(AnchorFinder(400, 133).anchors(b"ab" * 500_000))).shape[1] < 100
    )


def test_dedup_handles_edge_cases_overlaps_and_length_threshold(spark):
    rng = Random(1)
    at_threshold, below_threshold, split_text = (
        generate_text(rng, 200)[:length] for length in (400, 399, 600)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{at_threshold}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{below_threshold}{delimiter}" for delimiter in "34"),
        *(split_text[:300], split_text[300:], split_text),
        *("z" * 400, "y" * 401, "é" * 300, "period " * 20_000),
        *[generate_text(rng, 150)] * 2,
        generate_text(rng, 6500)
        + 2 * generate_text(rng, 120)
        + generate_text(rng, 30_000),
    ]
    assert_matches_brute_force(
        spark,
        texts,
        400,
        ids=[None if index % 3 == 0 else index // 4 for index in range(len(texts))],
    )


@pytest.mark.parametrize("window, bucket_size", [(1, 8), (17, 1000), (48, 2)])
def test_dense_repeats_with_and_without_oversized_buckets(spark, window, bucket_size):
    rng = Random(window)
    passages = [generate_text(rng, rng.randint(2, 25), "ab") for _ in range(8)]
    texts = [
        generate_text(rng, 2, "abc").join(rng.choices(passages, k=4))
        + generate_text(rng, 9)
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, texts[0], "a" * 300 + "b" + "a" * 200],
        window,
        bucket_size=bucket_size,
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    texts = read_column(tiny_dir, "documents", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in zip(
            texts, brute_force_dedup(texts.values(), 400)
        )
    ]
    assert sorted(
        map(tuple, jobs.documents_without_repeats(spark, str(tiny_dir)).collect())
    ) == sorted(expected)
