import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.helpers import frame, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import (
    containment,
    containment_in_corpus,
    downscaled,
    merged,
    scaled_sketch,
    sketch_documents,
)
from tickloom.llm.fingerprints import sketch_to_hex

LEFT, RIGHT = "left", "right"


def by_brute_force(text):
    words = (text or "").lower().encode().split()
    hashes = set()
    for start in range(max(len(words) - 4, 1) if words else 0):
        value = 42
        for word in words[start : start + 5]:
            value = xxh64_intdigest(word, value)
        hashes.add(value >> 1)
    return sorted(value for value in hashes if value < 2**60)


def sketch_pairs(spark, *pairs):
    texts_df = frame(spark, "left string, right string", list(pairs))
    return texts_df.select(
        *(scaled_sketch(col(side)).alias(side) for side in (LEFT, RIGHT))
    )


def test_sketch_keeps_every_hash_below_the_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(Random(n), n).title() for n in range(60)),
        generate_text(Random(0), 200_000),
        "la " * 500,
    ]
    sketches = sketch_documents(
        with_conflicting_columns(create_documents_df(spark, texts), "sketch")
    )
    rows = sorted(
        sketches.select("doc_id", "sketch", sketch_to_hex(col("sketch"))).collect()
    )
    assert [row.sketch for row in rows] == list(map(by_brute_force, texts))
    assert all(
        row[2] == "".join(f"{value:016x}" for value in row.sketch) for row in rows
    )
    assert extra_columns_preserved(sketches.drop("text", "sketch"))


def test_containment_in_a_much_longer_text(spark):
    rng = Random(1)
    excerpt = generate_text(rng, 1000)
    unrelated = generate_text(rng, 1000)
    filler = generate_text(rng, 200_000)
    doc = f"{filler} {excerpt}"
    pairs = sketch_pairs(
        spark,
        (excerpt, doc),
        (f"{excerpt} {unrelated}", doc),
        (unrelated, doc),
        (doc, excerpt),
    )
    estimates = [
        row[0] for row in pairs.select(containment(col(LEFT), col(RIGHT))).collect()
    ]
    assert estimates == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        pytest.approx(0.005, abs=0.002),
    ]


def test_containment_in_merged_corpus_sketches(spark):
    first, second, unseen = (generate_text(Random(seed), 1500) for seed in range(3))
    corpus = sketch_documents(create_documents_df(spark, [first, first, second, None]))
    docs = create_documents_df(
        spark,
        [f"{first} {second} {unseen}", first, first, unseen, None],
        ids=[0, 1, 1, None, 2],
    )
    result_df = containment_in_corpus(
        sketch_documents(with_conflicting_columns(docs, "hash")), corpus
    )
    containment_by_id = dict(result_df.select("doc_id", "containment").collect())
    assert containment_by_id == {
        0: pytest.approx(2 / 3, abs=0.07),
        1: 1,
        None: 0,
        2: None,
    }


def test_empty_sketch_matches_only_another_empty_sketch(spark):
    pairs = sketch_pairs(
        spark,
        (None, ""),
        ("", generate_text(Random(2), 300)),
        (generate_text(Random(2), 300), None),
    )
    assert [
        row[0] for row in pairs.select(containment(col(LEFT), col(RIGHT))).collect()
    ] == [1, 0, 0]


def test_sketches_merge_and_downscale_without_loss(spark):
    words = generate_text(Random(3), 2000).split()
    union = merged(col(LEFT), col(RIGHT))
    text = lit(" ".join(words))
    halves = sketch_pairs(spark, (" ".join(words[:1004]), " ".join(words[1000:])))
    assert all(
        halves.select(
            union == scaled_sketch(text),
            downscaled(union, 0.01) == scaled_sketch(text, 0.01),
        ).first()
    )


def test_sketching_handles_empty_input_and_avoids_udfs_and_shuffles(spark, tiny_dir):
    assert sketch_documents(create_documents_df(spark, [])).collect() == []
    plan = get_query_plan(
        sketch_documents(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
