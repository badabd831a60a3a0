import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    extra_columns_preserved,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tickloom.llm import (
    fit_language_profiles,
    identify_languages,
    jobs,
    keep_known_languages,
    languages,
)

LETTERS = {"latin": "abcdefg", "greek": "αβγδεζη", "han": "文字語言学"}


def brute_force_profile(text, dimensions):
    codes = [
        ord(character.lower()[0]) if character.isalpha() else 0
        for character in f" {text} "
    ]
    vectors = [languages.letter_vector(code, dimensions) for code in codes]
    trigrams = (
        np.roll(vectors[i - 1], 2) * np.roll(vectors[i], 1) * vectors[i + 1]
        for i in np.flatnonzero(codes)
    )
    return sum(trigrams, np.zeros(dimensions))


def create_labelled_df(spark, rows):
    return frame(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (lang, generate_text(Random(n), 200, alphabet))
        for lang, alphabet in LETTERS.items()
        for n in range(5)
    ]
    return with_conflicting_columns(
        create_labelled_df(
            spark, [*rows, (None, "zzz"), ("mute", None), ("mute", "123")]
        ),
        "count",
    )


@pytest.fixture(scope="module")
def profiles(lessons):
    return fit_language_profiles(lessons)


@pytest.mark.parametrize("step", [7, 1 << 19])
def test_profile_sums_trigram_vectors_over_full_text(monkeypatch, step):
    monkeypatch.setattr(languages, "_CHARACTERS_PER_STEP", step)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(Random(1), 400, "abcDEFGHIJKéİß,")]
    expected = [brute_force_profile(text, 100) for text in texts]
    assert np.array_equal(
        languages.compute_text_profiles(pa.array(texts), 100), expected
    )


def test_fit_uses_only_labelled_texts_with_letters_and_is_partition_invariant(
    lessons, profiles
):
    assert profiles.languages == sorted(LETTERS)
    assert np.array_equal(
        fit_language_profiles(lessons.repartition(3)).prototypes, profiles.prototypes
    )


def test_classifies_edge_cases_and_does_not_truncate_long_texts(spark, profiles):
    long_text = (
        generate_text(Random(2), 1000, LETTERS["latin"]) * 120
        + generate_text(Random(3), 1000, LETTERS["greek"]) * 300
    )
    texts = [None, "", "12 + 3!", "FACE", "FACE", "文字", long_text]
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts), "score"), profiles
    )
    rows = sorted(predictions.select("doc_id", "lang_pred", "score").collect())
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "latin",
        "latin",
        "han",
        "greek",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        0 < row.score <= 1 for row in rows[3:]
    )
    assert extra_columns_preserved(predictions.drop("text"))


def test_prediction_depends_on_letter_order_and_breaks_ties_alphabetically(spark):
    model = fit_language_profiles(
        create_labelled_df(
            spark, [("up", "abcde"), ("down", "edcba"), ("also_up", "abcde")]
        )
    )
    rows = sorted(
        identify_languages(
            create_documents_df(spark, ["abcd", "dcba"]), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == ["also_up", "down"]


def test_filter_drops_texts_without_letters_or_in_an_unknown_script(spark, profiles):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [None, "123", generate_text(Random(4), 300, "абвгд"), "a bad decade"]
        )
    )
    filtered_df = keep_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [3]


def test_handles_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(create_labelled_df(spark, []))
    assert identify_languages(
        create_documents_df(spark, ["words"]), empty_profiles
    ).first()[2:] == ("und", 0)
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = read_column(sample_dir, "documents", "lang")
    rows = jobs.document_languages(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: zlib.crc32(b"%d" % id_) % 4 == 2 for id_ in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
