"""Readers for the text corpus tables, and helpers shared by all document operators.

Operators read only the columns they need, so extra columns may have any name. When an operator
adds result columns to its input, they replace existing columns of the same name.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct, xxhash64
from pyspark.sql.types import StructType

from aerocohort.llm.kernels.arrays import SLICE_BYTES, make_chunked
from aerocohort.sources.files import SharedPath
from aerocohort.sources.workspace import materialise

# Composite key that identifies and orders documents: the id (nulls last), then the text hash.
# Rows with the same key are duplicates of one document.
DOCUMENT_KEY = ["rank", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """A folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents with their recorded language and source."""
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        return self._read("documents", schema)

    def labels(self) -> DataFrame:
        """Read the binary (0 or 1) labels, which cover a subset of the documents."""
        return self._read("labels", "doc_id bigint, quality int, toxic int")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must not appear in training data."""
        return self._read("benchmark", "item_id bigint, text string")

    def embeddings(self) -> DataFrame:
        """Read the float or double embeddings, each with an id and a class ``label``."""
        df = self.spark.read.parquet(f"{self.folder}/embeddings.parquet")
        return df.select("vec_id", "embedding", "label")

    def fingerprint(self) -> str:
        """Hash file metadata to detect added, removed or rewritten files without opening them."""
        table_paths = (
            f"{self.folder}/{name}.parquet"
            for name in ("documents", "labels", "benchmark")
        )
        existing_paths = [
            path for path in table_paths if SharedPath(self.spark, path).exists()
        ]
        files = self.spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        )
        digest = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
        return files.selectExpr(digest).first()[0]

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def held_out() -> Column:
    """Flag rows in the 20% holdout split. Rows with a null id are always held out."""
    return expr("nvl(crc32(string(doc_id)) % 5 = 0, true) AS held_out")


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return expr("make_valid_utf8(nvl(string(text), ''))")


def key_columns() -> list[Column]:
    """Derive the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``. They are never null."""
    return [
        expr(f"nvl(bigint(doc_id), {2**63 - 1}) AS rank"),
        expr("xxhash64(string(text), isnull(text)) AS text_hash"),
    ]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct beside ``DOCUMENT_KEY`` to avoid name clashes in joins."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow function to ``column`` (the text by default) in slices of bounded size."""
    # Spark may duplicate a deterministic UDF call into every filter that uses its result.
    udf = arrow_udf(make_chunked(func, slice_bytes), return_type).asNondeterministic()
    return udf(sanitize_text() if column is None else column)


def with_udf_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a struct-returning Arrow function to each text and add its fields as columns."""
    temp_col = "_record"
    while temp_col in map(str.lower, docs.columns):
        temp_col += "_"
    return (
        docs.withColumn(
            temp_col, apply_arrow_udf(func, schema, slice_bytes=slice_bytes)
        )
        .withColumns(
            {name: col(temp_col)[name] for name in StructType.fromDDL(schema).names}
        )
        .drop(temp_col)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write in the block completes.

    Otherwise they would fill executor disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared folder and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialise(df)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` training examples with ``doc_id``, ``text`` and ``label``.

    Sampling uses a hash of the id, so it is deterministic across runs. Labels other than 0 and 1
    are ignored. If a document has several labels, the maximum is used.
    """
    sampled_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
