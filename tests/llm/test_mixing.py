import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.helpers import frame
from tests.llm.corpus import extra_columns_preserved, with_conflicting_columns
from tickloom.llm import (
    fixed_weights,
    jobs,
    mix_sources,
    repetition_rates,
    tempered_weights,
)

SCHEMA = "doc_id bigint, source string, text string"


def poisson_quantile(probability, rate):
    cdf = 0
    for n in count():
        cdf += math.exp(n * math.log(rate) - rate - math.lgamma(n + 1))
        if cdf > probability:
            return n


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["web"] * 6000
        + ["books"] * 1000
        + [None] * 500
        + ["rare"] * 2
        + ["unwanted"] * 498
    )
    return frame(
        spark,
        SCHEMA,
        [(doc_id, source, "ten chars.") for doc_id, source in enumerate(sources)],
    )


def test_copy_counts_match_poisson_quantiles_and_source_targets(docs):
    weights = {"web": 1, "books": 4, None: 2, "rare": 3, "absent": 5}
    expected_rates = {
        "web": 800 / 6000,
        "books": 3200 / 1000,
        None: 1600 / 500,
        "rare": 2400 / 2,
    }
    rates_df = repetition_rates(docs, fixed_weights(weights)).select("source", "rate")
    assert dict(rates_df.collect()) == pytest.approx(expected_rates)
    mixture = mix_sources(docs, fixed_weights(weights), seed=7).collect()
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in docs.select(
            "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
        ).collect()
        if source in expected_rates
        for copy in range(
            poisson_quantile(row_hash % 2**64 / 2**64, expected_rates[source])
        )
    ]
    assert sorted((row.doc_id, row.copy) for row in mixture) == expected
    target_counts = {"web": 800, "books": 3200, None: 1600, "rare": 2400}
    assert Counter(row.source for row in mixture) == pytest.approx(
        target_counts, rel=0.12
    )


def test_shuffle_order_is_global_uniform_and_deterministic(docs):
    mixture = mix_sources(docs, tempered_weights(0), epochs=0.5).collect()
    assert [row.shuffle_key for row in mixture] == sorted(
        row.shuffle_key for row in mixture
    )
    assert list(
        Counter(row.source for row in mixture[:1000]).values()
    ) == pytest.approx([200] * 5, abs=50)
    assert (
        mix_sources(docs.repartition(3), tempered_weights(0), epochs=0.5).collect()
        == mixture
    )
    assert (
        mix_sources(docs, tempered_weights(0), epochs=0.5, seed=1).collect() != mixture
    )


def test_source_proportions_use_text_size_not_row_count(spark):
    df = frame(
        spark,
        SCHEMA,
        [(0, "long", "x" * 900_000), (1, "short", "x" * 100_000), (2, "short", None)],
    )
    rates_df = repetition_rates(df, tempered_weights(0.5)).select("source", "rate")
    assert dict(rates_df.collect()) == pytest.approx(
        {"long": 0.75 / 0.9, "short": 0.25 / 0.1}
    )


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    rows = [
        (None, "a", None),
        (1, "a", ""),
        (2, "a", "twice"),
        (2, "a", "twice"),
        (3, "hollow", None),
    ]
    mixture = mix_sources(
        with_conflicting_columns(frame(spark, SCHEMA, rows), "copy", "size"),
        lit(1),
        epochs=30,
    )
    copies = Counter((row.doc_id, row.copy) for row in mixture.collect())
    assert {doc_id for doc_id, _ in copies} == {None, 1, 2}
    assert all(n == (2 if doc_id == 2 else 1) for (doc_id, _), n in copies.items())
    assert extra_columns_preserved(mixture)


def test_handles_empty_input_or_weights_and_rejects_negative_weights(spark, docs):
    assert mix_sources(frame(spark, SCHEMA, []), tempered_weights(1)).collect() == []
    assert mix_sources(docs, fixed_weights({})).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, fixed_weights({"web": -1}))


def test_job_samples_about_one_epoch_of_unchanged_documents(spark, sample_dir):
    input_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mixture = (
        jobs.mixed_documents(spark, str(sample_dir)).select(*input_df.columns).collect()
    )
    assert set(mixture) <= set(input_df.collect()) and len(mixture) == pytest.approx(
        input_df.count(), rel=0.12
    )
