import logging

import pytest
from pyspark.sql import functions as F

from aerocohort.operators.cleaning import CleaningMetrics, cleaning_counts, preprocess
from aerocohort.plans.cleaning import clean_and_count
from aerocohort.plans.stages import cohort_builder
from aerocohort.settings import DEFAULTS
from aerocohort.sources.inputs import Inputs
from tests.builders import reading
from tests.comparison import assert_matches_sql, assert_same_rows


def test_single_scan_produces_table_and_cleaning_counts(spark, tiny_dir, output):
    texts_df = Inputs(spark, tiny_dir).reading_texts()
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    metrics = CleaningMetrics(
        texts_df.mapInArrow(count_scanned_rows, texts_df.schema), DEFAULTS.filters
    )
    preprocess(metrics.readings).write.parquet(output)
    counts_df = metrics.counts()
    assert_same_rows(counts_df, cleaning_counts(texts_df, DEFAULTS.filters))
    assert (
        counts_df.agg(F.min("rows_left")).first()[0]
        == spark.read.parquet(output).count()
    )
    assert rows_scanned.value == texts_df.count()


def test_clean_and_count_writes_cleaned_table(spark, tiny_dir, output):
    clean_and_count(spark, tiny_dir, output=output)
    stored_df = spark.read.parquet(f"{output}/clean_texts")
    assert_matches_sql(stored_df, "preprocess_text_readings", tiny_dir)


@pytest.mark.parametrize("value", [12.0, 985.0])
def test_cohort_builder_logs_counts_even_if_all_rows_are_dropped(
    spark, tables, caplog, value
):
    caplog.set_level(logging.INFO, "aerocohort")
    timestamps = "2023-01-01T00:00:00Z", "2023-06-15T00:00:00Z"
    readings = [
        reading(unique_id, utc, value=value) for unique_id, utc in enumerate(timestamps)
    ]
    cohort_builder(spark, tables(readings=readings))
    rows_left = int(value < 500)
    assert f"extreme: {rows_left} rows left, {1 - rows_left} dropped" in caplog.text
