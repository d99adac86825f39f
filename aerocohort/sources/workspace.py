"""Room for intermediate results in the cluster's shared folder."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerocohort.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

# The scratch tables of the innermost step that will release them, by their folders.
_scratch: ContextVar[dict[str, DataFrame]] = ContextVar("scratch")


def is_local_mode(spark: SparkSession) -> bool:
    """Whether all tasks run inside the session's own JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aerocohort-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    run = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/aerocohort/{run}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, chosen: str | None, *inside: str) -> str:
    """Where a job stores its tables: in the caller's folder, or else in a new one."""
    return "/".join(
        [chosen.rstrip("/") if chosen else new_scratch_folder(spark, "output"), *inside]
    )


def materialise(frame: DataFrame) -> DataFrame:
    """Write a result to the shared folder and read it from there.

    This cuts the lineage in a way that survives the loss of executors, and lets each later use
    read just the columns it needs.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    frame.write.parquet(folder)
    table = spark.read.schema(frame.schema).parquet(folder)
    _scratch.get({})[folder] = table
    return table


@contextmanager
def temporary_tables() -> Iterator[dict[str, DataFrame]]:
    """Delete the tables that this thread materialises in a block, also if the block fails.

    This suits a step whose result is no DataFrame, such as a fitted model. The block is given the
    tables by their folders, and keeps one by taking it out.
    """
    made: dict[str, DataFrame] = {}
    outer = _scratch.set(made)
    try:
        yield made
    finally:
        _scratch.reset(outer)
        for folder, table in made.items():
            SharedPath(table.sparkSession, folder).remove()


def releases_scratch(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a step delete the tables that it materialised, except the one that it returns.

    That one is read from its own files, so it needs none of the others, even after the loss of an
    executor. If the step fails, all the tables that it finished go. Tables that were given to it,
    or written by other threads, are left alone.
    """

    @wraps(step)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with temporary_tables() as made:
            result = step(*args, **kwargs)
            folder = next(
                (folder for folder, table in made.items() if table is result), None
            )
            if folder is None:
                made.clear()
                raise ValueError(
                    f"{step.__name__} must return a table that it materialised"
                )
            del made[folder]
        _scratch.get({})[folder] = result
        return result

    return run


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A DataFrame of a few rows that Spark can use without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
