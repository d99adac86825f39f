"""The six row filters, supporting both typed and string-serialised readings."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from aerocohort.functions.lists import list_contains_any
from aerocohort.functions.numbers import parse_number
from aerocohort.functions.printed import MISSING_TEXT
from aerocohort.operators.parsing import is_string_column
from aerocohort.settings import FILTER_NAMES, FilterSettings


def numeric_value(readings: DataFrame) -> Column:
    """Return the concentration as a double, or null for non-numeric strings."""
    value = col("value")
    return parse_number(value) if is_string_column(readings, "value") else value


def build_filter_conditions(
    readings: DataFrame, filters: FilterSettings
) -> dict[str, Column]:
    """Map each enabled filter's name to its predicate. Null values never pass a filter."""
    return {
        name: _build_condition(name, readings, filters)
        for name in FILTER_NAMES
        if name in filters.enabled
    }


def _build_condition(name: str, readings: DataFrame, filters: FilterSettings) -> Column:
    match name:
        case "pollutant":
            return col("parameter").contains(filters.pollutant)
        case "coordinates" if is_string_column(readings, "coordinates"):
            return col("coordinates") != MISSING_TEXT
        case "coordinates":
            return col("coordinates").isNotNull()
        case "extreme":
            return numeric_value(readings) <= filters.extreme_value
        case "non_negative":
            # The upper bound excludes NaN, which Spark sorts above every number.
            value = numeric_value(readings)
            return (value >= 0) & (value < math.inf)
        case "countries":
            return list_contains_any(col("country"), filters.countries)
        case "cities":
            return list_contains_any(col("city"), filters.cities)
    raise ValueError(f"Unknown filter {name}")


def passes_filters(readings: DataFrame, filters: FilterSettings) -> Column:
    """Return a predicate matching readings that pass all enabled filters."""
    return reduce(
        operator.and_, build_filter_conditions(readings, filters).values(), lit(True)
    )


def apply_filters(readings: DataFrame, filters: FilterSettings) -> DataFrame:
    """Keep the readings that pass all enabled filters."""
    return readings.filter(passes_filters(readings, filters))


def count_remaining_rows(steps: dict[str, Column]) -> Column:
    """Build a ``counts`` array aggregate: total rows, then the rows remaining after each filter."""
    cumulative_conditions = accumulate(steps.values(), operator.and_, initial=lit(True))
    return array(*map(count_if, cumulative_conditions)).alias("counts")


def unpivot_step_counts(counts_df: DataFrame, steps: Iterable[str]) -> DataFrame:
    """Unpivot :func:`count_remaining_rows` output into remaining and dropped counts per step.

    Step 0 is the unfiltered input.
    """
    step_columns = posexplode(lit(["input", *steps])).alias("step", "step_name")
    return counts_df.select("counts", step_columns).selectExpr(
        "step",
        "step_name",
        "counts[step] AS rows_left",
        "counts[greatest(step - 1, 0)] - counts[step] AS rows_dropped",
    )
