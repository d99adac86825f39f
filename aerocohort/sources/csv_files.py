"""CSV I/O that preserves text verbatim, without inferring nulls or dropping fields.

Files are parsed by Spark's built-in reader, using the session's file systems.
"""

import posixpath
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from aerocohort.operators.joins import LookupTable
from aerocohort.sources.files import (
    FILE_COLUMN,
    SharedPath,
    get_file_parallelism,
    literal_path,
    read_files,
)
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, create_small_df

# RFC 4180 with LF line endings: quotes are escaped by doubling, and backslashes are literal. Set
# the line separator explicitly because Spark's auto-detection would convert quoted CRLF to LF.
_DIALECT = {"sep": ",", "encoding": "UTF-8", "quote": '"', "escape": '"'}
_LAYOUT_OPTIONS = {"header": True, "lineSep": "\n"}
_WRITE_OPTIONS = {
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Selects which hidden files to read: CSV files, but not marker or checksum files.
_CSV_FILE_PATTERN = r".*\.csv(\.(?!crc)\w+)?"


class CsvRecords(NamedTuple):
    """Parsed CSV records and, separately, the text of records with too many fields."""

    records: DataFrame
    overlong: DataFrame


def write_csv(rows: DataFrame, folder: str, **options: str) -> None:
    """Write CSV files with headers to a new folder. Nulls are written as empty fields."""
    rows.write.options(**(_DIALECT | _LAYOUT_OPTIONS | _WRITE_OPTIONS | options)).csv(
        folder
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or folder, including compressed files, using ``schema`` or string columns.

    Empty and missing string fields become empty strings, and ``NA`` and ``NaN`` are preserved.
    Both LF and CRLF line endings are supported. ``options`` are Spark CSV options that override
    the default dialect. A record with too many fields, or a value that cannot be cast, fails the
    query with an error naming the file.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if schema is None:
        reader = spark.read.options(
            **(_DIALECT | {"header": True, "multiLine": True} | options)
        )
        schema = reader.csv(literal_path(path), recursiveFileLookup=True).schema
    records_df = _read_records(
        spark, path, len(schema), options, hidden_names=_CSV_FILE_PATTERN
    )
    error_message = concat(
        lit("Too many fields in "), FILE_COLUMN, lit(": "), "overlong"
    )
    valid_df = records_df.filter(
        assert_true(isnull("overlong"), error_message).isNull()
    )
    return valid_df.select(
        [_cast_field(col(f"field_{i}"), field) for i, field in enumerate(schema)]
    )


def read_csv_prefix(
    spark: SparkSession, root: str, prefix: str, suffix: str, columns: Sequence[str]
) -> CsvRecords:
    """Read CSV files under ``root`` whose relative ``path`` matches ``prefix`` and ``suffix``.

    All fields are read as strings, and missing trailing fields become empty strings. Only the
    folder named in the prefix is listed.
    """
    folder, name_prefix = posixpath.split(prefix)
    fields = [f"field_{i}" for i in range(len(columns))]
    if SharedPath(spark, f"{root}/{folder}").exists():
        records_df = _read_records(
            spark, f"{root}/{folder}", len(columns), {"header": False}, ending=suffix
        )
    else:
        column_names = (FILE_COLUMN, *fields, "overlong")
        records_df = create_small_df(
            spark, [], ", ".join(f"{name} string" for name in column_names)
        )
    records_df = records_df.filter(col(FILE_COLUMN).startswith(name_prefix)).coalesce(
        get_file_parallelism(spark)
    )
    # Detect headers here because Spark would mistake a blank CRLF-terminated line for the header.
    df = materialise(records_df.withColumn("number", monotonically_increasing_id()))
    header_ids = LookupTable.store(
        df.groupBy(FILE_COLUMN).agg(F.min("number").alias("number")).drop(FILE_COLUMN)
    )
    path = concat(lit(prefix.removesuffix(name_prefix)), FILE_COLUMN)
    df = header_ids.attach(df, ["number"], "left_anti").select(
        path, "overlong", *fields
    )
    return CsvRecords(
        records=df.filter("overlong IS NULL").drop("overlong").toDF("path", *columns),
        overlong=df.filter("overlong IS NOT NULL").drop(*fields).toDF("path", "record"),
    )


def _read_records(
    spark: SparkSession,
    path: str,
    num_fields: int,
    options: dict[str, str | bool],
    **file_filters: str,
) -> DataFrame:
    """Read records as ``FILE_COLUMN``, ``field_<n>`` and ``overlong`` columns.

    ``overlong`` holds the text of records with too many fields. The read schema includes one extra
    field, so Spark treats every record without it as corrupt and returns the raw text. That text
    shows what the parsed fields cannot: whether a trailing CR was quoted, and whether the extra
    field is empty or absent.
    """
    fields = [f"field_{i}" for i in range(num_fields)]
    schema_ddl = ", ".join(f"{name} string" for name in (*fields, "spare"))
    dialect = {name: options.get(name, default) for name, default in _DIALECT.items()}
    read_options = {
        "format": "csv",
        "multiLine": True,
        "columnNameOfCorruptRecord": "text",
    }
    read_options |= dialect | _LAYOUT_OPTIONS | options
    df = read_files(
        spark, path, f"{schema_ddl}, text string", **file_filters, **read_options
    )

    raw_text = col("text")
    delimiter = dialect["sep"]
    sentinel = uuid.uuid4().hex
    parsed_with_sentinel = from_csv(
        concat(raw_text, lit(delimiter + sentinel)), schema_ddl, dialect
    )
    has_extra_fields = raw_text.contains(2 * delimiter) | raw_text.contains(
        2 * dialect["quote"]
    )
    has_extra_fields = isnotnull("spare") | (
        has_extra_fields & ~parsed_with_sentinel.cast("string").contains(sentinel)
    )
    parsed_record = struct(*fields, "spare")
    serialised_record = to_csv(parsed_record, dialect | _WRITE_OPTIONS)
    ends_in_cr = coalesce(*reversed(fields)).endswith("\r")
    record = when(ends_in_cr, from_csv(raw_text, schema_ddl, dialect)).otherwise(
        parsed_record
    )
    return (
        df.filter(~raw_text.eqNullSafe("") & ~raw_text.eqNullSafe("\r"))
        .withColumn(
            "overlong",
            when(isnull(raw_text), serialised_record).when(has_extra_fields, raw_text),
        )
        .withColumn("record", record)
        .select(FILE_COLUMN, *(f"record.{name}" for name in fields), "overlong")
        .fillna("", fields)
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return raw_value.alias(field.name)
    error_message = concat(
        lit(f"No {field.dataType.simpleString()} in "),
        FILE_COLUMN,
        lit(": "),
        raw_value,
    )
    value = coalesce(raw_value.try_cast(field.dataType), raise_error(error_message))
    return when(raw_value != "", value).alias(field.name)


class CsvTable(StoredTable):
    """A stored table backed by CSV files."""

    def _write_files(self, rows: DataFrame, folder: str, **options: int) -> None:
        write_csv(rows, folder, **options)

    def _read_files(self, schema: StructType) -> DataFrame:
        return read_csv(self.spark, self.path, schema)
