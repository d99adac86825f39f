"""Run a corpus through checkpointed pipeline stages so that an interrupted run can resume.

Each stage writes its own table and records its input version: the fingerprint of the input files
for the first stage, and the upstream table's version for the rest. A stage is rerun if and only if
that version has changed, so downstream stages never read stale data.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aerocohort.llm.corpus import Corpus, releasing_shuffles
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts, and whether its existing table was reused."""

    stage: str
    given: int
    kept: int
    reused: bool


def run_stages(
    corpus: Corpus,
    stages: Iterable[tuple[str, Stage]],
    output: str,
    resume: bool = True,
) -> Iterator[StageResult]:
    """Run each stage, write its output as Parquet to ``<output>/<name>``, and yield its result.

    ``resume=False`` reruns every stage, which is required after changing stage code or parameters.
    """
    spark = corpus.spark
    docs = corpus.documents()
    input_version = corpus.fingerprint()
    input_count = docs.count()
    for name, stage in stages:
        table = StoredTable(spark, f"{output}/{name}")
        reused = resume and table.note() == input_version
        if not reused:
            with temporary_tables():
                result = stage(spark, docs, corpus.folder)
                with releasing_shuffles(spark):
                    table.replace(result, input_version)
        docs = table.read()
        input_version = table.version()
        output_count = docs.count()
        yield StageResult(name, input_count, output_count, reused)
        input_count = output_count
