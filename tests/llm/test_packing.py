import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    extra_columns_preserved,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tickloom.llm import assemble_sequences, jobs, pack_pieces, tokenise_into_pieces
from tickloom.llm.frames import resolve_tokenizer_path
from tickloom.llm.packing.patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tickloom.llm.packing.pieces import _CachedWordEncoder


def min_bin_count(lengths, capacity):
    @cache
    def solve(remaining, residuals):
        if not remaining:
            return len(residuals)
        size, rest = remaining[0], remaining[1:]
        options = [
            (*residuals[:i], free - size, *residuals[i + 1 :])
            for i, free in enumerate(residuals)
            if free >= size
        ]
        return min(
            solve(rest, tuple(sorted(option)))
            for option in [*options, (*residuals, capacity - size)]
        )

    return solve(tuple(sorted(lengths, reverse=True)), ())


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def expand_patterns(patterns):
    return [
        [size for size, count in contents for _ in range(count)]
        for contents, n in patterns
        for _ in range(n)
    ]


def expected_pieces(texts, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def count_valid_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert sorted(end_offsets) == list(range(len(end_offsets))) and all(
        end <= capacity for end in end_offsets.values()
    )
    return len(end_offsets)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 30), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=31)
    )
    remainder = np.repeat(np.arange(31), remaining_counts).tolist()
    assert sorted(sum(expand_patterns(fixed), remainder)) == sorted(lengths)
    assert all(sum(contents) <= 30 for contents in expand_patterns(fixed))
    assert len(expand_patterns(fixed)) + min_bin_count(remainder, 30) == min_bin_count(
        lengths, 30
    )


@pytest.mark.parametrize(
    "lengths, first_bin",
    [
        ([95, 10, 10], [95]),
        ([70, 30, 1, 1, 1], [70, 30]),
        ([60, 38, 20, 17], [60, 38]),
        ([60, 21, 18, 15], [60, 21, 18]),
    ],
)
def test_finds_each_kind_of_dominant_set(lengths, first_bin):
    assert expand_patterns(plan_bins(Counter(lengths), 100)[0])[0] == first_bin


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bins = expand_patterns(
        best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=21))
    )
    assert sorted(map(sum, bins)) == best_fit_loads(lengths, 20)


def test_plan_for_a_trillion_items_is_small():
    rng = Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    fixed, best_fit = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for contents, n_bins in fixed + best_fit:
        packed_counts.update({length: count * n_bins for length, count in contents})
    assert packed_counts == Counter(histogram) and len(fixed + best_fit) < 5 * 2048


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenisation(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(2), 30_000),
        "a " * 15,
        "a " * 16,
        "It's ΟΔΟΣ<|endoftext|>e ́\x1c\x85b",
    ]
    ids = [None, 7, 7, *range(len(texts) - 3)]
    pieces = tokenise_into_pieces(
        with_conflicting_columns(create_documents_df(spark, texts, ids), "ids"),
        resolve_tokenizer_path(name),
        16,
        by_word=by_word,
    )
    assert Counter(map(tuple, pieces.collect())) == Counter(
        expected_pieces(zip(ids, texts), resolve_tokenizer_path(name), 16)
    )


def test_encoder_cache_stays_bounded_with_very_long_words(monkeypatch):
    monkeypatch.setattr("tickloom.llm.packing.pieces._CACHED_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoder = _CachedWordEncoder(tokenizer.to_str())
    for seed in range(40):
        text = "known words " + generate_text(Random(seed % 30), 400).replace(" ", ",")
        [token_ids] = encoder.encode(pa.array([text]))
        assert (
            np.frombuffer(token_ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert encoder._words.nbytes + encoder._word_ids.nbytes < 30_000


def test_packs_all_rows_with_duplicates_and_skewed_lengths(spark):
    rows = [
        (None, 3),
        (None, 3),
        *[(1, 5)] * 40,
        *((n, n % 10 + 1) for n in range(200)),
    ]
    pieces = with_conflicting_columns(
        frame(spark, "doc_id bigint, length int", rows), "offset", "first_rank"
    )
    packed = pack_pieces(pieces, 10)
    assert Counter(map(tuple, packed.select("doc_id", "length").collect())) == Counter(
        rows
    )
    assert count_valid_sequences(packed.collect(), 10) == math.ceil(
        sum(length for _, length in rows) / 10
    )
    assert extra_columns_preserved(packed)


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = create_documents_df(spark, [generate_text(Random(n), n) for n in range(30)])
    packed = pack_pieces(
        tokenise_into_pieces(docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 32),
        32,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(
        jobs.chunk_with_checksums(create_documents_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(frame(spark, "length int", [(length,)]), 10)


def test_job_packs_sample_data_with_low_padding(spark, sample_dir):
    rows = jobs.packed_documents(spark, str(sample_dir)).collect()
    texts = read_column(sample_dir, "documents", "text").items()
    expected = expected_pieces(
        texts, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_valid_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
