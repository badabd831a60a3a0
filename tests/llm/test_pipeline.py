import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import frame
from tests.llm.corpus import extra_columns_preserved, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def stages(spark, tiny_dir, tmp_path_factory):
    """Run the stages on sample data plus edge-case rows, and return the input and each stage's output by name."""
    sample_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    words = " ".join(
        row.text for row in sample_df.filter("lang = 'en'").collect()
    ).split()
    # The email address is synthetic test data.
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "12345 !!!", "en", "src0", 9),
        (None, " ".join(words[::-7]), None, None, None),
        *[(-3, " ".join(words[:2000:40]) + " someone@mail.example", "en", "src1", 0)]
        * 2,
    ]
    docs = with_conflicting_columns(
        sample_df.union(frame(spark, SCHEMA, edge_case_rows)), "copy"
    )
    results = {"input": docs}
    output_dir = tmp_path_factory.mktemp("stages")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tiny_dir)).write.parquet(str(output_dir / name))
        docs = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_all_stages_except_last_preserve_columns(stages):
    for result in list(stages.values())[:-1]:
        assert result.dtypes == stages["input"].dtypes and extra_columns_preserved(
            result
        )


def test_language_stage_drops_only_texts_with_no_detected_language(stages):
    dropped = Counter(stages["input"].collect()) - Counter(
        stages["language_id"].collect()
    )
    assert {row.doc_id for row in dropped} == {-1, -2}


def test_dedup_stage_removes_duplicate_texts(stages):
    before = stages["language_id"].collect()
    after = stages["simhash_near_dedup"].collect()
    assert set(after) <= set(before) and {None, -3} <= {row.doc_id for row in after}
    assert (
        0.9 * len({row.text for row in before})
        < len(after)
        == len({row.text for row in after})
    )


def test_redaction_stage_changes_only_texts_with_pii(stages):
    before = {row.doc_id: row for row in stages["simhash_near_dedup"].collect()}
    after = {row.doc_id: row for row in stages["pii_redaction"].collect()}
    changed = [row for row in after.values() if row != before[row.doc_id]]
    assert after.keys() == before.keys() and after[-3].text.endswith(" <EMAIL>")
    assert all(
        re.search("<[A-Z_]+>", row.text) and row.n_chars == len(row.text)
        for row in changed
    )
    assert not any("@" in row.text for row in after.values())


def test_packing_stage_includes_every_sampled_copy(stages):
    mixture = stages["source_mixing"].collect()
    assert set(mixture) <= set(stages["pii_redaction"].collect()) and len(
        set(mixture)
    ) < len(mixture)
    first_pieces = stages["best_fit_packing"].filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in mixture
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert packed.collect() == [] and {"ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
