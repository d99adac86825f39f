"""Test that a checkpointed run reuses completed stages unless their inputs have changed."""

import pytest

from aerocohort.llm.corpus import Corpus, store
from aerocohort.llm.runs import run_stages
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import collect_row_counts


def drop_empty(spark, docs, folder):
    return store(docs).filter("text != ''")


def drop_short(spark, docs, folder):
    return docs.filter("length(text) > 3")


def break_down(spark, docs, folder):
    store(docs)
    raise TimeoutError


STAGES = [("filled", drop_empty), ("long", drop_short)]


@pytest.fixture
def corpus(spark, documents, tmp_path):
    documents(["", None, "one", "three"]).write.parquet(f"{tmp_path}/documents.parquet")
    return Corpus(spark, str(tmp_path))


def test_run_resumes_from_failed_stage(spark, corpus, output, count_scratch):
    with pytest.raises(TimeoutError):
        list(run_stages(corpus, [STAGES[0], ("long", break_down)], output))
    results = list(run_stages(corpus, STAGES, output))
    assert results == [("filled", 4, 2, True), ("long", 2, 1, False)]
    assert collect_row_counts(spark.read.parquet(f"{output}/long"), "text") == {
        ("three",): 1
    }
    assert count_scratch() == 0


def test_stages_rerun_when_input_changes(spark, corpus, documents, output):
    def run_and_get_reuse_flags(stages=STAGES, **options):
        return [
            result.reused for result in run_stages(corpus, stages, output, **options)
        ]

    assert run_and_get_reuse_flags() == [False, False]
    assert run_and_get_reuse_flags() == [True, True]
    assert run_and_get_reuse_flags(STAGES[:1], resume=False) == [False]
    assert run_and_get_reuse_flags() == [True, False]

    benchmark_df = create_small_df(spark, [(0, "item")], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{corpus.folder}/benchmark.parquet")
    assert run_and_get_reuse_flags() == [False, False]

    documents(["seven"]).write.parquet(
        f"{corpus.folder}/documents.parquet", mode="append"
    )
    assert run_and_get_reuse_flags() == [False, False]
    assert collect_row_counts(spark.read.parquet(f"{output}/long"), "text") == {
        ("three",): 1,
        ("seven",): 1,
    }
