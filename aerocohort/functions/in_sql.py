"""SQL UDFs that expose the parsing rules to analysts who write their own queries.

Spark inlines each function's SQL expression at the call site, so they run in the JVM like built-in
functions. They return null for unparseable input and never fail a query.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from aerocohort.functions.geo import METRES_PER_DEGREE
from aerocohort.functions.instants import (
    DAY_MILLIS,
    LOCAL_TIMESTAMP_PATTERN,
    MAX_MILLIS,
    UTC_TIMESTAMP_PATTERN,
)
from aerocohort.functions.numbers import DECIMAL_CHARS_PATTERN
from aerocohort.functions.printed import COORDINATES_STRUCT_PATTERN, DATE_STRUCT_PATTERN


class SqlFunction(NamedTuple):
    """A SQL UDF definition: signature, return type, description and body expression."""

    signature: str
    returns: str
    comment: str
    body: str


# Order matters: later functions depend on earlier ones.
SQL_FUNCTIONS = (
    SqlFunction(
        "parse_number(text STRING)",
        "DOUBLE",
        "The finite number that decimal text stands for",
        f"nanvl(IF(text RLIKE r'{DECIMAL_CHARS_PATTERN}', try_cast(text AS DOUBLE), NULL)"
        " % double('inf'), NULL)",
    ),
    SqlFunction(
        "parse_instant(text STRING)",
        "TIMESTAMP_LTZ",
        "The instant of ISO-8601 text that ends in Z",
        f"IF(text RLIKE r'{UTC_TIMESTAMP_PATTERN}', try_cast(text AS TIMESTAMP_LTZ), NULL)",
    ),
    SqlFunction(
        "parse_local_instant(text STRING)",
        "TIMESTAMP_LTZ",
        "The instant of ISO-8601 text that ends in Z or in an offset",
        f"IF(text RLIKE r'{LOCAL_TIMESTAMP_PATTERN}', try_cast(text AS TIMESTAMP_LTZ), NULL)",
    ),
    SqlFunction(
        "printed_instant(text STRING)",
        "TIMESTAMP_LTZ",
        "The instant U of a date that is printed as {utc=U, local=L}",
        f"parse_instant(regexp_extract(text, r'{DATE_STRUCT_PATTERN}', 1))",
    ),
    SqlFunction(
        "printed_local_instant(text STRING)",
        "TIMESTAMP_LTZ",
        "The instant L of a date that is printed as {utc=U, local=L}",
        f"parse_local_instant(regexp_extract(text, r'{DATE_STRUCT_PATTERN}', 2))",
    ),
    SqlFunction(
        "printed_longitude(text STRING)",
        "DOUBLE",
        "The number X of coordinates that are printed as {latitude=Y, longitude=X}",
        f"parse_number(regexp_extract(text, r'{COORDINATES_STRUCT_PATTERN}', 2))",
    ),
    SqlFunction(
        "printed_latitude(text STRING)",
        "DOUBLE",
        "The number Y of coordinates that are printed as {latitude=Y, longitude=X}",
        f"parse_number(regexp_extract(text, r'{COORDINATES_STRUCT_PATTERN}', 1))",
    ),
    SqlFunction(
        "place(x DOUBLE, y DOUBLE)",
        "STRUCT<x: DOUBLE, y: DOUBLE>",
        "A longitude and a latitude as one value, if both are finite",
        "IF(abs(x) < double('inf') AND abs(y) < double('inf'), named_struct('x', x, 'y', y), NULL)",
    ),
    SqlFunction(
        "printed_place(text STRING)",
        "STRUCT<x: DOUBLE, y: DOUBLE>",
        "The place of printed coordinates, if both are numbers",
        "place(printed_longitude(text), printed_latitude(text))",
    ),
    SqlFunction(
        "list_entries(text STRING)",
        "ARRAY<STRING>",
        "The entries of a list that is printed as [A,B], untrimmed",
        "split(substring(text, 2, length(text) - 2), ',')",
    ),
    SqlFunction(
        "from_epoch_millis(millis BIGINT)",
        "TIMESTAMP_LTZ",
        "The instant that lies some milliseconds after the start of 1970",
        f"IF(millis >= -{MAX_MILLIS} AND millis <= {MAX_MILLIS}, timestamp_millis(millis), NULL)",
    ),
    SqlFunction(
        "utc_day(instant TIMESTAMP_LTZ)",
        "DATE",
        "The date of an instant in UTC, whatever the time zone of the session",
        f"date_from_unix_date(int(floor(unix_millis(instant) / {DAY_MILLIS})))",
    ),
    SqlFunction(
        "grid_cell(coordinate DOUBLE, resolution_m DOUBLE)",
        "BIGINT",
        "The number of the raster cell that holds a longitude or a latitude",
        "IF(abs(coordinate) < double('inf'),"
        f" floor(try_divide(coordinate, resolution_m / {METRES_PER_DEGREE}D)), NULL)",
    ),
)


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as temporary functions, replacing any with the same names."""
    for signature, return_type, comment, body in SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} "
            f"COMMENT '{comment}' RETURN {body}"
        )
