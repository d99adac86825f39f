"""Readers for the input tables, each a Parquet file or directory under one data directory.

Pass ``catalog:<schema>`` instead of a directory to read the tables from the session catalog.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from aerocohort.concurrency import parallel_map
from aerocohort.settings import COLLECTIONS, Collection
from aerocohort.sources.catalog import describe_table
from aerocohort.sources.files import SharedPath, list_files, folder_number, literal_path
from aerocohort.sources.schemas import (
    FOLDER_MONTHS,
    SCHEMAS,
    pixel_schema,
    pixel_table_name,
)

CATALOG_PREFIX = "catalog:"

# Supported date partitioning schemes, mapped to SQL for a partition's first and last month.
_PARTITION_MONTH_BOUNDS = {
    ("year",): ("100 * year + 1", "100 * year + 12"),
    ("year", "month"): ("100 * year + month", "100 * year + month"),
    ("month",): ("month", "month"),
}

Imagery = dict[Collection, DataFrame]


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


@dataclass(frozen=True)
class ReadingSource:
    """A catalog table or Parquet directory of readings, and its UTC timestamp string column.

    If ``date_column`` is a struct field, the local timestamp comes from its sibling ``local``.
    ``dated_by`` lists any partition columns derived from the UTC timestamp: ``year``, ``year`` and
    ``month``, or a ``month`` such as 202304. These enable partition pruning for date ranges.
    """

    table: str
    date_column: str = "date.utc"
    dated_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.dated_by and self.dated_by not in _PARTITION_MONTH_BOUNDS:
            raise ValueError(
                f"dated_by must be one of {list(_PARTITION_MONTH_BOUNDS)}, not {self.dated_by}"
            )

    @property
    def folder(self) -> str | None:
        """The readings directory, or None for a catalog table."""
        return self.table if "/" in self.table else None

    def rows(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        """Read the table or the given files, with timestamps in the standard ``date`` struct."""
        parent_struct = self.date_column.rpartition(".")[0]
        local_time = (
            col(f"{parent_struct}.local") if parent_struct else lit(None).cast("string")
        )
        date_struct = struct(
            col(self.date_column).alias("utc"), local_time.alias("local")
        )
        reader = (
            spark.read.schema(self._schema)
            if self.date_column == "date.utc"
            else spark.read
        )
        if files:
            source_df = reader.option("basePath", self.folder).parquet(
                *map(literal_path, files)
            )
        else:
            source_df = (
                reader.parquet(self.folder) if self.folder else spark.table(self.table)
            )
        return source_df.withColumn("date", date_struct)

    def readings(self, spark: SparkSession, files: Sequence[str] = ()) -> DataFrame:
        """Conform :meth:`rows` to the declared schema, adding month bounds if date-partitioned."""
        readings = self.rows(spark, files).to(self._schema)
        if not self.dated_by:
            return readings
        month_bounds = "struct({} AS first, {} AS last)".format(
            *_PARTITION_MONTH_BOUNDS[self.dated_by]
        )
        return readings.withColumn(FOLDER_MONTHS, expr(month_bounds)).drop(
            *self.dated_by
        )

    def months(self, spark: SparkSession) -> list[int]:
        """Return the sorted start months of the date partitions, using only partition names.

        Views have no partitions of their own, so they return an empty list.
        """
        if not self.dated_by:
            return []
        if self.folder:
            paths = list_files(spark, self.folder)
        elif any(
            column.isPartition for column in spark.catalog.listColumns(self.table)
        ):
            partitions = spark.sql(
                "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.table}
            )
            paths = partitions.selectExpr("concat('/', partition, '/') AS path")
        else:
            return []
        partition_values = paths.selectExpr(*map(folder_number, self.dated_by))
        months = partition_values.selectExpr(
            f"{_PARTITION_MONTH_BOUNDS[self.dated_by][0]} AS first"
        )
        return sorted(month for (month,) in months.dropna().distinct().collect())

    @property
    def _schema(self) -> StructType:
        partition_fields = (f"{name} int" for name in self.dated_by)
        return StructType.fromDDL(", ".join([SCHEMAS["readings"], *partition_fields]))


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables with their declared schemas, avoiding schema inference."""

    spark: SparkSession
    folder: str
    source: ReadingSource | None = None

    def path(self, name: str) -> str | None:
        """Return a table's path, or None for a catalog table."""
        path = f"{self.folder}/{name}.parquet"
        return None if path.startswith(CATALOG_PREFIX) else path

    def location(self, name: str) -> str:
        """Return the location of a table's Parquet files, querying the catalog if needed."""
        if path := self.path(name):
            return path
        table = self._catalog_name(name)
        details = describe_table(self.spark, table)
        if details.get("Provider", "").lower() != "parquet":
            raise SchemaError(f"Table {table} isn't stored as Parquet files")
        return details["Location"]

    def table(self, name: str) -> DataFrame:
        """Read a table declared in ``SCHEMAS``."""
        return self._read(name, SCHEMAS[name])

    def readings(self, files: Sequence[str] = ()) -> DataFrame:
        """Read the raw archive or the given files. Rows sharing a ``unique_id`` are duplicates."""
        if self.source or files:
            return (self.source or ReadingSource(self.path("readings"))).readings(
                self.spark, files
            )
        return self.table("readings").select(
            StructType.fromDDL(SCHEMAS["readings"]).names
        )

    def reading_files(self) -> DataFrame | None:
        """List the archive's files, or return None for a catalog table."""
        path = self.source.folder if self.source else self.path("readings")
        return list_files(self.spark, path) if path else None

    def reading_months(self) -> list[int]:
        """Return the start months of the archive's date partitions, if any."""
        return self.source.months(self.spark) if self.source else []

    def reading_texts(self) -> DataFrame:
        """Load the readings whose columns are serialised as strings."""
        return self.table("reading_texts")

    def feed(self) -> DataFrame:
        """Read the received JSON messages. Rows sharing a ``message_id`` are duplicates."""
        return self.table("reading_feed")

    def pixels(self, collection: Collection, files: Sequence[str] = ()) -> DataFrame:
        """Read a collection's selected bands from its raw pixel table or the given files."""
        name = pixel_table_name(collection)
        schema = pixel_schema(collection)
        if not files or SharedPath(self.spark, self.path(name)).is_file():
            return self._read(name, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*map(literal_path, files)).to(StructType.fromDDL(schema))

    def pixel_files(self, collection: Collection) -> DataFrame | None:
        """List a collection's raw files, or return None for a catalog table."""
        path = self.path(pixel_table_name(collection))
        return list_files(self.spark, path) if path else None

    def imagery(self, collections: Iterable[Collection] = COLLECTIONS) -> Imagery:
        """Read the raw pixels of each collection."""
        return {collection: self.pixels(collection) for collection in collections}

    def imagery_version(self, collections: Sequence[Collection]) -> str:
        """Return a fingerprint that changes when a raw file is added, deleted or rewritten.

        No files are opened. Catalog tables may not be file-based, so their changes are not detected.
        """
        listings = [
            listing
            for listing in map(self.pixel_files, collections)
            if listing is not None
        ]
        fingerprint_sql = (
            "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modified))))"
        )
        return (
            reduce(DataFrame.union, listings).selectExpr(fingerprint_sql).first()[0]
            if listings
            else ""
        )

    def stored_types(self, name: str) -> dict[str, str]:
        """Return a table's actual column types, or an empty dict if the table is missing."""
        spark, path = self.spark, self.path(name)
        if self.source and name == "readings":
            return dict(self.source.rows(spark).dtypes)
        if path:
            return (
                dict(spark.read.parquet(path).dtypes)
                if SharedPath(spark, path).exists()
                else {}
            )
        table = self._catalog_name(name)
        return (
            dict(spark.table(table).dtypes) if spark.catalog.tableExists(table) else {}
        )

    def check_schemas(self, collections: Iterable[Collection]) -> None:
        """Validate the archive and pixel schemas, raising one :class:`SchemaError` for all errors."""
        expected_schemas = {"readings": SCHEMAS["readings"]}
        expected_schemas |= {
            pixel_table_name(collection): pixel_schema(collection)
            for collection in collections
        }
        errors = []
        for name, actual_types in zip(
            expected_schemas,
            parallel_map(self.spark, self.stored_types, expected_schemas),
        ):
            if not actual_types:
                errors.append(f"table {name} is missing")
                continue
            for field in StructType.fromDDL(expected_schemas[name]):
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise SchemaError(f"Unusable input in {self.folder}: " + "; ".join(errors))

    def _read(self, name: str, schema: str) -> DataFrame:
        if path := self.path(name):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.table(self._catalog_name(name)).to(StructType.fromDDL(schema))

    def _catalog_name(self, name: str) -> str:
        return f"{self.folder.removeprefix(CATALOG_PREFIX)}.{name}"
