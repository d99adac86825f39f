"""Tables registered in the session catalog for access from SQL."""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Maps each way of handling an existing table to its Spark save mode.
SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table with the ``fail`` behaviour."""


def get_save_mode(if_exists: str) -> str:
    """Return the Spark save mode for ``replace``, ``append`` or ``fail``."""
    if if_exists not in SAVE_MODES:
        raise ValueError(
            f"Unknown behaviour {if_exists!r}; choose from {list(SAVE_MODES)}"
        )
    return SAVE_MODES[if_exists]


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Provider`` and ``Location``."""
    metadata_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", args=[table])
    return {row.col_name: row.data_type for row in metadata_df.collect()}


def get_bucket_count(spark: SparkSession, table: str) -> int | None:
    """Return a table's bucket count, or None if it is not bucketed."""
    return int(describe_table(spark, table).get("Num Buckets", 0)) or None


class BucketSpec(NamedTuple):
    """The column and bucket count for hash bucketing. Each bucket is sorted by that column.

    Spark needs no shuffle to group by the column, or to join two tables on it if their bucket
    counts match.
    """

    column: str
    count: int


@dataclass(frozen=True)
class CatalogTable:
    """An external table ``schema_name.table_name`` with its data stored under ``folder``."""

    spark: SparkSession
    folder: str
    schema_name: str
    table_name: str
    buckets: BucketSpec | None = None

    @property
    def name(self) -> str:
        """The schema-qualified table name."""
        return f"{self.schema_name}.{self.table_name}"

    def write(self, df: DataFrame, if_exists: str) -> None:
        """Write ``df`` to the table. ``if_exists`` is ``replace``, ``append`` or ``fail``."""
        mode = get_save_mode(if_exists)
        if if_exists == "replace" or not self.spark.catalog.tableExists(self.name):
            self._replace(df)
        elif if_exists == "append":
            self._writer(df).saveAsTable(self.name, mode=mode)
        else:
            raise TableExistsError(f"Table {self.name} already exists")

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def _replace(self, df: DataFrame) -> None:
        """Write a staging table to a new location, then swap it in. Old data files are kept."""
        spark, catalog = self.spark, self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"Table {self.name} is not external; replacing it would delete files"
            )
        schema_path = f"{self.folder}/{self.schema_name}"
        version = uuid.uuid4().hex[:8]
        path = f"{schema_path}/{self.table_name}-{version}"
        staging_table = f"{self.name}_{version}"
        sql_args = {
            "schema": self.schema_name,
            "table": self.name,
            "draft": staging_table,
        }
        sql_args |= {"home": schema_path, "path": path}
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :home",
            args=sql_args,
        )
        self._writer(df).saveAsTable(staging_table, path=path)
        if catalog.tableExists(self.name) and self._layout(self.name) == self._layout(
            staging_table
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", args=sql_args
            )
            spark.sql("DROP TABLE IDENTIFIER(:draft)", args=sql_args)
            catalog.refreshTable(self.name)
        else:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args=sql_args)
            spark.sql(
                "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:table)",
                args=sql_args,
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.buckets:
            return df.write.format("parquet")
        # Repartition to one task per bucket so each task writes a single file.
        column, num_buckets = self.buckets
        writer = df.repartition(num_buckets, column).write.format("parquet")
        return writer.bucketBy(num_buckets, column).sortBy(column)

    def _layout(self, table: str) -> tuple:
        metadata = describe_table(self.spark, table)
        layout_keys = (
            "Provider",
            "Num Buckets",
            "Bucket Columns",
            "# Partition Information",
        )
        return self.spark.table(table).dtypes, *map(metadata.get, layout_keys)
