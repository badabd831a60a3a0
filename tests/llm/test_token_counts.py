import math
import runpy
from random import Random

import pytest
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    extra_columns_preserved,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tickloom.llm import count_tokens, jobs, read_piece_scores
from tickloom.llm.frames import resolve_tokenizer_path
from tickloom.llm.token_counts import WORD_START, ScoredTrie, index_pieces_by_suffix


@pytest.fixture(scope="module")
def piece_scores():
    return read_piece_scores(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))


def reference_token_counts(texts, piece_scores):
    fallback_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *fallback_pieces, *piece_scores.items()],
        unk_id=0,
        byte_fallback=True,
    )
    words_per_text = ((text or "").encode().split() for text in texts)
    return [
        sum(len(model.tokenize(WORD_START + word.decode())) for word in words)
        for words in words_per_text
    ]


def test_prefers_most_likely_segmentation_over_longest_match():
    trie = ScoredTrie(
        index_pieces_by_suffix(
            {"a": -1, "b": -1, "c": -1, "ab": -1.5, "abc": -9, "bb": -2}
        ),
        -20,
        100,
    )
    assert [trie.insert(word) for word in ("ab", "abc", "bb", "aé", "")] == [
        1,
        2,
        1,
        3,
        0,
    ]


def test_shared_prefix_is_scored_once():
    trie = ScoredTrie(index_pieces_by_suffix({"a": -1}), -20, 100)
    for word in ("token", "tokens", "tokenise", "token", "to"):
        trie.insert(word)
    assert len(trie) == 1 + len("token") + len("s") + len("ise")


@pytest.mark.parametrize("max_nodes", [1, 7, 100])
def test_pre_token_exceeding_trie_capacity_is_counted_in_bounded_memory(
    piece_scores, max_nodes
):
    words = [
        "internationalisation" * 200,
        "inter",
        generate_text(Random(2), 2000).replace(" ", "𒀀"),
        "international",
    ]
    trie = ScoredTrie(
        index_pieces_by_suffix(piece_scores), min(piece_scores.values()) - 10, max_nodes
    )
    for word, expected in zip(words, reference_token_counts(words, piece_scores)):
        assert trie.insert(WORD_START + word) == expected
        assert len(trie) <= max(max_nodes, max(map(len, piece_scores)) + 3)


def test_ranked_piece_probabilities_sum_to_one(piece_scores):
    assert sum(map(math.exp, piece_scores.values())) == pytest.approx(1)


@pytest.mark.parametrize("trie_nodes", [50, 1_000_000])
def test_counts_match_reference_for_edge_case_and_long_texts(
    spark, piece_scores, trie_nodes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 2000) * 500,
        "x" * 20_000,
        "𒀀𒀁a\x0bb",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "n_tokens"
    ).coalesce(1)
    counts_df = count_tokens(docs_df, piece_scores, trie_nodes)
    assert [
        row.n_tokens for row in counts_df.select("n_tokens").collect()
    ] == reference_token_counts(texts, piece_scores)
    assert extra_columns_preserved(counts_df.drop("text", "n_tokens"))


def test_empty_input(spark, piece_scores):
    assert count_tokens(create_documents_df(spark, []), piece_scores).collect() == []


def test_job_runs_from_cli(spark, tiny_dir, tmp_path, monkeypatch, piece_scores):
    monkeypatch.setattr(
        "sys.argv",
        ["", "document_token_counts", str(tiny_dir), str(tmp_path / "counts")],
    )
    runpy.run_module("tickloom.llm")
    texts = read_column(tiny_dir, "documents", "text")
    counts = dict(spark.read.parquet(str(tmp_path / "counts")).collect())
    assert counts == dict(
        zip(texts, reference_token_counts(texts.values(), piece_scores))
    )
