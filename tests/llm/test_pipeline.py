"""The insults in this module are synthetic test data."""

from collections import Counter

import corpus_pipeline
from aerocohort.llm.byte_pairs import BytePairTokenizer
from aerocohort.llm.corpus import store
from aerocohort.llm.vocabularies import BYTE_RANKS_FILE, resolve_vocabulary_path
from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import replace_words, prose, collect_row_counts


def run_all_stages(spark, docs, data_dir):
    """Return the final stage's output, asserting that all earlier stages preserve the schema."""
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, data_dir))
    return docs


def test_each_stage_processes_previous_stage_output(
    spark, documents, tmp_path, count_scratch
):
    benchmark_item = prose(30, 1)
    paragraph = prose(60, 2)
    original = prose(200, 3)
    texts = [
        f"You idiot. You stupid moron. You scum.\n{paragraph}",
        f"First.\n{paragraph}",
        f"Second.\n{paragraph}",
        original,
        replace_words(original, 1, 4),
        f"{prose(40, 5)} {replace_words(benchmark_item, 3, 6)}",
    ]
    tables = {
        "documents": documents(texts),
        "labels": create_small_df(spark, [], "doc_id bigint, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, [(0, benchmark_item)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert count_scratch() == 1
    decoded = (
        BytePairTokenizer(resolve_vocabulary_path(BYTE_RANKS_FILE))
        .decode(tokens_df)
        .collect()
    )
    assert {row.doc_id: row.decoded.decode() for row in decoded} == {
        1: texts[1],
        2: "Second.",
        3: original,
    }


def test_dedup_of_multiline_near_duplicates_keeps_only_unique_content(
    spark, documents, tiny_dir
):
    lines = [prose(100, seed) for seed in range(6)]
    every_line_edited = [
        replace_words(line, 1, seed) for seed, line in enumerate(lines)
    ]
    one_line_edited = [*lines[:3], replace_words(lines[3], 1, 9), *lines[4:]]
    docs = documents(map("\n".join, (lines, every_line_edited, one_line_edited, lines)))
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = store(stage(spark, docs, tiny_dir))
    assert dict(docs.select("doc_id", "text").collect()) == {
        0: "\n".join(lines),
        2: one_line_edited[3],
    }


def test_cli_writes_each_stage_once(spark, tiny_dir, output, capsys):
    for expected_reused in (0, len(corpus_pipeline.STAGES)):
        corpus_pipeline.main(["--data", tiny_dir, "--output", output])
        assert capsys.readouterr().out.count("finished earlier") == expected_reused
    tables = (
        spark.read.parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    non_toxic, line_deduped, near_deduped, decontaminated, encoded = (
        collect_row_counts(table, "doc_id") for table in tables
    )
    assert non_toxic > line_deduped >= near_deduped > decontaminated == encoded != {}


def test_handles_edge_case_rows(spark, odd_documents, tiny_dir):
    tokens_df = run_all_stages(spark, odd_documents, tiny_dir)
    expected = Counter((n, n in (1, 2), True) for n in (1, 2, 3, 4, 6, 7, 8, 8, None))
    assert (
        collect_row_counts(
            tokens_df.selectExpr("doc_id", "n_tokens = 0", "lossless"), "*"
        )
        == expected
    )


def test_handles_empty_input(spark, documents, tiny_dir):
    assert run_all_stages(spark, documents([]), tiny_dir).collect() == []
