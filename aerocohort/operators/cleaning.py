"""Clean raw readings and validate their timestamps and coordinates.

The individual steps expect typed readings. :func:`filter_valid_readings`, :func:`preprocess` and
the reporting helpers also accept readings serialised as text.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from aerocohort.functions.geo import is_finite_point
from aerocohort.functions.instants import (
    format_utc,
    format_with_offset,
    is_instant,
    parse_local_instant,
    extract_local_date,
)
from aerocohort.functions.printed import MISSING_TEXT
from aerocohort.operators.filters import (
    apply_filters,
    unpivot_step_counts,
    build_filter_conditions,
    count_remaining_rows,
)
from aerocohort.operators.observed import ObservedFrame
from aerocohort.operators.parsing import parse_readings
from aerocohort.settings import DEFAULTS, FilterSettings
from aerocohort.sources.schemas import FOLDER_MONTHS
from aerocohort.sources.stored import BatchTable

log = logging.getLogger(__name__)

IS_FIXED = "mobile = 'false'"
IS_MONITOR = "sourcetype = 'government'"
IS_CHEAP_SENSOR = "sourcetype = 'other'"


def filter_date_range(readings: DataFrame, start: date, end: date) -> DataFrame:
    """Keep readings dated from ``start`` (inclusive) to ``end`` (exclusive).

    ISO-8601 strings sort chronologically, so comparing them directly allows predicate pushdown to
    Parquet file statistics. For a date-partitioned archive, partitions out of range are pruned.
    """
    if FOLDER_MONTHS in readings.columns:
        first_month, end_month = (100 * day.year + day.month for day in (start, end))
        last_month = end_month - (end.day == 1)
        months = col(FOLDER_MONTHS)
        readings = readings.filter(
            (months["last"] >= first_month) & (months["first"] <= last_month)
        )
    utc = col("date.utc")
    return readings.filter((utc >= start.isoformat()) & (utc < end.isoformat())).drop(
        FOLDER_MONTHS
    )


def with_coordinates(readings: DataFrame) -> DataFrame:
    """Add longitude as ``x`` and latitude as ``y``."""
    return readings.withColumns(
        {"x": col("coordinates.longitude"), "y": col("coordinates.latitude")}
    )


def filter_valid_coordinates(readings: DataFrame) -> DataFrame:
    """Keep readings with valid coordinates, and add those as ``x`` and ``y``."""
    return with_coordinates(readings).filter(is_finite_point())


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid timestamp, and derive ``measured_at`` and ``day`` from it."""
    utc = col("date.utc")
    return readings.filter(is_instant(utc)).withColumns(
        {"measured_at": utc.try_cast("timestamp"), "day": extract_local_date(utc)}
    )


def with_timestamps(readings: DataFrame) -> DataFrame:
    """Add the UTC and local timestamps as strings normalised to UTC.

    Expects a valid ``date.utc``. ``timestamp_local`` is null if ``date.local`` cannot be parsed.
    """
    return readings.withColumns(
        {
            "timestamp_utc": format_utc(col("date.utc")),
            "timestamp_local": format_with_offset(
                parse_local_instant(col("date.local"))
            ),
        }
    )


def with_year(readings: DataFrame) -> DataFrame:
    """Add the ``year`` of each reading's timestamp, or null if it is missing or invalid."""
    utc = col("date.utc")
    return readings.withColumn(
        "year", when(is_instant(utc), year(extract_local_date(utc)))
    )


def fill_missing_text(readings: DataFrame) -> DataFrame:
    """Replace nulls with ``{}`` in every string column."""
    return readings.fillna(MISSING_TEXT)


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate readings, keeping ``unique_id`` and the given columns (all by default).

    Rows with the same id are exact duplicates, so other columns can be pruned before the shuffle.
    """
    return (readings.select("unique_id", *columns) if columns else readings).distinct()


def filter_valid_readings(
    readings: DataFrame, filters: FilterSettings = DEFAULTS.filters
) -> DataFrame:
    """Apply the filters and drop rows with invalid timestamps or coordinates. Keeps duplicates."""
    return filter_valid_timestamps(
        filter_valid_coordinates(apply_filters(parse_readings(readings), filters))
    )


def clean_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of the valid, deduplicated readings of the target pollutant."""
    return deduplicate_readings(filter_valid_readings(readings), *columns)


def get_station_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``location``, ``value`` and the given columns for clean readings with a location."""
    return clean_readings(
        readings.filter("location IS NOT NULL"), "location", "value", *columns
    )


def finalize_readings(valid_df: DataFrame) -> DataFrame:
    """Prepare valid readings for output by filling null strings and formatting both timestamps."""
    return with_timestamps(fill_missing_text(valid_df)).drop("measured_at")


def preprocess(
    readings: DataFrame, filters: FilterSettings = DEFAULTS.filters
) -> DataFrame:
    """Filter readings, extract timestamps and coordinates, and drop invalid points and dates."""
    return finalize_readings(filter_valid_readings(readings, filters))


def cleaning_counts(
    readings: DataFrame, filters: FilterSettings, dates: bool = True
) -> DataFrame:
    """Count the rows left after each filter, the coordinate check and the optional date check."""
    readings = parse_readings(readings if dates else readings.drop("date"))
    steps = _build_cleaning_conditions(readings, filters, dates)
    return unpivot_step_counts(readings.agg(count_remaining_rows(steps)), steps)


class CleaningMetrics:
    """Collects :func:`cleaning_counts` as observed metrics while a query runs on ``readings``."""

    def __init__(
        self, readings: DataFrame, filters: FilterSettings, dates: bool = True
    ) -> None:
        parsed_df = parse_readings(readings)
        self._steps = _build_cleaning_conditions(parsed_df, filters, dates)
        self._observed = ObservedFrame(parsed_df, count_remaining_rows(self._steps))
        self.readings = self._observed.rows

    def counts(self) -> DataFrame:
        """Return the row counts per step. Call this after the query result has been written."""
        return unpivot_step_counts(self._observed.aggregates(), self._steps)


@contextmanager
def reporting(
    readings: DataFrame, filters: FilterSettings, journal: BatchTable | None = None
) -> Iterator[DataFrame]:
    """Log cleaning counts for the readings written in the ``with`` block, reusing its scan.

    The counts are also appended to ``journal``, if given. Counting requires reading the rows, so
    filters are pushed down to the scan only if there is no journal and INFO logging is disabled.
    """
    if not journal and not log.isEnabledFor(logging.INFO):
        yield readings
        return
    metrics = CleaningMetrics(readings, filters)
    yield metrics.readings
    _log_steps(metrics.counts())
    if journal:
        journal.add(metrics.counts())


def log_cleaning_counts(readings: DataFrame, filters: FilterSettings) -> None:
    """Log cleaning counts for readings that are not written out, using one column-pruned scan."""
    if log.isEnabledFor(logging.INFO):
        _log_steps(cleaning_counts(readings, filters))


def _build_cleaning_conditions(
    parsed_df: DataFrame, filters: FilterSettings, dates: bool
) -> dict[str, Column]:
    has_valid_coordinates = is_finite_point(
        "coordinates.longitude", "coordinates.latitude"
    )
    steps = build_filter_conditions(parsed_df, filters) | {
        "valid_point": has_valid_coordinates
    }
    return steps | {"readable_date": is_instant(col("date.utc"))} if dates else steps


def _log_steps(counts_df: DataFrame) -> None:
    for step in counts_df.collect():
        log.info(
            "%s: %d rows left, %d dropped",
            step.step_name,
            step.rows_left,
            step.rows_dropped,
        )
