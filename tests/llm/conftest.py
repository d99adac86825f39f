from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from aerocohort.sources.workspace import create_small_df
from tests.llm.texts import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def make_documents(texts: Iterable[str | None]) -> DataFrame:
        rows = [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ]
        return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)

    return make_documents


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns that collide with internal column names."""
    extra_cols = (f"'mine' AS {name}" for name in CLASHING_COLUMNS)
    return (
        create_small_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        .selectExpr("*", *extra_cols)
        .coalesce(3)
    )
