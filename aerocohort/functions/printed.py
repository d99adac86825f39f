"""Records as a query service prints them, such as ``{latitude=20.5, longitude=10.25}``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, when

from aerocohort.functions.numbers import parse_number

# Serialized form of a missing value.
MISSING_TEXT = "{}"

DATE_STRUCT_PATTERN = r"(?s)^\{utc=([^,]*), local=(.*)\}\z"
COORDINATES_STRUCT_PATTERN = r"^\{latitude=([^,]*), longitude=([^}]*)\}\z"


def parse_date(text: Column) -> Column:
    """Parse a serialized date into ``utc`` and ``local`` strings, both empty if it is truncated."""
    utc, local = (regexp_extract(text, DATE_STRUCT_PATTERN, group) for group in (1, 2))
    return struct(utc.alias("utc"), local.alias("local"))


def parse_coordinates(text: Column) -> Column:
    """Parse serialized coordinates into ``latitude`` and ``longitude``, each null if not numeric."""
    y, x = (
        parse_number(regexp_extract(text, COORDINATES_STRUCT_PATTERN, group))
        for group in (1, 2)
    )
    return when(text != MISSING_TEXT, struct(y.alias("latitude"), x.alias("longitude")))
