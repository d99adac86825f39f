"""Check that labels of held-out documents never leak into a model."""

import pytest
from pyspark.sql.functions import col, lit, when

from aerocohort.llm import queries
from aerocohort.llm.corpus import Corpus, held_out


@pytest.fixture(scope="module")
def misleading_dir(spark, tiny_dir, tmp_path_factory):
    """Write the sample corpus with deliberately corrupted held-out labels and languages."""
    corpus = Corpus(spark, tiny_dir)
    corrupted_dir = tmp_path_factory.mktemp("misleading")
    overrides = {
        "lang": lit("xx"),
        "quality": 1 - col("quality"),
        "toxic": 1 - col("toxic"),
    }
    for name, df in (("documents", corpus.documents()), ("labels", corpus.labels())):
        for column in overrides.keys() & df.columns:
            corrupted_col = when(held_out(), overrides[column]).otherwise(df[column])
            df = df.withColumn(column, corrupted_col)
        df.write.parquet(str(corrupted_dir / f"{name}.parquet"))
    return str(corrupted_dir)


@pytest.mark.parametrize(
    "job", [queries.toxicity, queries.language_id, queries.quality_classifier]
)
def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, misleading_dir, job):
    expected, actual = (
        sorted(job(spark, path).collect()) for path in (tiny_dir, misleading_dir)
    )
    for expected_row, actual_row in zip(expected, actual, strict=True):
        assert expected_row.asDict() == pytest.approx(actual_row.asDict())
