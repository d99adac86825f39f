"""Run every job on long, highly repetitive texts, the worst case for most algorithms."""

import pytest

from aerocohort.llm import queries
from aerocohort.sources.workspace import create_small_df

TEXTS = [
    "a" * 300_000,
    "word " * 100_000,
    "line\n" * 50_000,
    " " * 200_000,
    "語" * 100_000,
]

# Maps each job to an output column or expression and its expected values for TEXTS.
EXPECTED = {
    queries.quality_rules: ("n_repeat_words", [0, 100_000, 50_000, 0, 0]),
    queries.minhash_dedup: ("n_shingles", [1, 1, 1, 0, 1]),
    queries.toxicity: ("predicted", [0] * 5),
    queries.token_counts: ("over_limit", [True, True, True, False, True]),
    queries.language_id: ("lang_pred", ["en", "en", "en", "und", "en"]),
    queries.suffix_array_dedup: ("n_removed", [len(text.encode()) for text in TEXTS]),
    queries.byte_bpe: ("n_tokens > 0", [True] * 5),
    queries.quality_classifier: ("predicted", [1] * 5),
    queries.line_dedup: ("n_removed", [0, 0, 49_999, 0, 0]),
    queries.decontamination: ("doc_id", [1]),
    queries.token_alignment: (
        "n_links > 0 AND n_links = n_a + n_b - n_groups",
        [True] * 5,
    ),
}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("extreme")
    tables = {
        "documents": documents(TEXTS),
        "labels": create_small_df(
            spark, [(1, 1, 0)], "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_small_df(
            spark, [(0, "word " * 20)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_handles_repetitive_texts(spark, folder, job):
    column, expected = EXPECTED[job]
    rows = job(spark, folder).selectExpr("doc_id", column).collect()
    assert [value for _, value in sorted(rows)] == expected
