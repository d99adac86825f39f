"""Parse lists serialized as strings, such as ``[XA,XZ]``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, length, lit, split, substring


def list_entries(text: Column) -> Column:
    """Drop the first and last characters and split on commas, without trimming the entries."""
    return split(substring(text, 2, length(text) - 2), ",")


def list_contains_any(text: Column, values: Sequence[str]) -> Column:
    """Check whether the serialized list contains any of the given values."""
    return arrays_overlap(list_entries(text), lit(list(values)))
