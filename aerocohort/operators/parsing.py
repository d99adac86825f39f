"""Parse readings that a query service serialised as strings into typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from aerocohort.functions.numbers import parse_number
from aerocohort.functions.printed import parse_coordinates, parse_date


def is_string_column(readings: DataFrame, column: str) -> bool:
    """Return whether the column has string type."""
    return (column, "string") in readings.dtypes


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse ``date``, ``value`` and ``coordinates`` to the archive schema if they are strings.

    Malformed input yields null numbers and empty time fields instead of failing the job.
    """
    parsers = {
        "date": parse_date,
        "value": parse_number,
        "coordinates": parse_coordinates,
    }
    parsed_cols = {
        name: parsers[name](col(name))
        for name in parsers
        if is_string_column(readings, name)
    }
    return (
        with_columns_evaluated_once(readings, parsed_cols) if parsed_cols else readings
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, evaluating each expression only once per row.

    With a plain ``withColumns``, Spark inlines a column's expression into every filter that
    references it. Generator output is not inlined this way.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, inline(array(fields))).select(*output_cols)
