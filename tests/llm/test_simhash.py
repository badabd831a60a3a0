from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    extra_columns_preserved,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tickloom.llm import drop_near_duplicates, jobs, near_duplicate_groups
from tickloom.llm.components import connected_components
from tickloom.llm.frames import working_tables
from tickloom.llm.hamming import find_hamming_edges, plan_segments


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint_of(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, max_distance=4):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    matching_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return label_components(fingerprints, ids[matching_pairs].tolist())


@pytest.mark.parametrize("max_distance", range(64))
def test_segments_cover_all_bits_and_satisfy_pigeonhole_bound(max_distance):
    segments = plan_segments(max_distance)
    assert sum(segment.width for segment in segments) == 64
    assert sum(segment.radius + 1 for segment in segments) > max_distance


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(4, 50_000), (4, 40), (1, 50_000), (7, 100)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_rows
):
    rng = Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(700))]
    values = {
        *centres,
        *(
            flip_random_bits(centre, max_distance + extra)
            for centre in centres
            for extra in (0, 1)
        ),
    }
    values |= {flip_random_bits(centres[2], rng.randint(1, 6)) for _ in range(500)}
    fingerprints = {to_signed_int64(value): value for value in values}
    with working_tables(spark) as checkpoint:
        fingerprints_df = frame(
            spark, "fingerprint bigint", [(value,) for value in fingerprints]
        )
        edges = find_hamming_edges(
            fingerprints_df, max_distance, checkpoint, tile_rows
        ).collect()
    assert label_components(fingerprints, edges) == brute_force_components(
        fingerprints, max_distance
    )
    assert len(edges) < 4 * len(fingerprints)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(400)),
        *((-1, -n) for n in range(2, 300)),
        (1000, 1001),
        (1001, 1000),
    ]
    with working_tables(spark) as checkpoint:
        labels = dict(
            connected_components(
                frame(spark, "left bigint, right bigint", edges), checkpoint
            ).collect()
        )
    assert sorted(Counter(labels.values()).values()) == [2, 299, 401]
    assert all(
        labels[left] == labels[right] == labels[labels[left]] for left, right in edges
    )


def test_near_duplicate_groups_for_edge_case_long_and_edited_texts(spark):
    base = generate_text(Random(1), 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        f"{base} one more",
        "É",
        "é",
        "a b c d e",
        generate_text(Random(2), 70_000),
    ]
    fingerprints = dict(enumerate(map(fingerprint_of, texts)))
    components = brute_force_components(fingerprints)
    rows = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (id_, to_signed_int64(value), components[id_])
        for id_, value in fingerprints.items()
    ]
    assert [components[id_] for id_ in range(13)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
        8,
        11,
        12,
    ]


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    texts = ["a", "a", "a", "b", "b", "c", None, ""]
    ids = [None, 4, 4, None, None, 4, 9, 8]
    docs = with_conflicting_columns(create_documents_df(spark, texts, ids))
    deduped_df = drop_near_duplicates(docs)
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(4, "a"), (None, "b"), (4, "c"), (8, "")]
    )
    assert deduped_df.columns == docs.columns and extra_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        id_: fingerprint_of(text)
        for id_, text in read_column(sample_dir, "documents", "text").items()
    }
    components = brute_force_components(fingerprints)
    expected = [
        (id_, f"{value:016x}", components[id_]) for id_, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, jobs.simhash_components(spark, str(sample_dir)).collect())
    ) == sorted(expected)
