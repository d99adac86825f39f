"""Training and validation windows derived from the date range of a pollutant's readings."""

import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, from_json, lit, when

from aerocohort.functions.instants import start_of_day
from aerocohort.operators.cleaning import filter_date_range, filter_valid_timestamps
from aerocohort.settings import SplitSettings
from aerocohort.sources.schemas import FOLDER_MONTHS
from aerocohort.sources.workspace import create_small_df

log = logging.getLogger(__name__)

SET_COLUMN = "train_validation_set"
COHORT_KEY = (SET_COLUMN, "cohort_type")
IS_TRAINING = "cohort_type = 'training'"
IS_VALIDATION = "cohort_type = 'validation'"

_WINDOW_SCHEMA = (
    "pollutant string, train_validation_set int, cohort_type string, "
    "start_date date, end_date date, cohort string"
)


class TimeWindow(NamedTuple):
    """A cohort's date range, from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""

    pollutant: str
    train_validation_set: int
    cohort_type: str
    start_date: date
    end_date: date

    @property
    def key(self) -> tuple[int, str]:
        """The window's values for the columns in ``COHORT_KEY``."""
        return self.train_validation_set, self.cohort_type

    @property
    def label(self) -> str:
        """The cohort's name, such as ``0_2024-02-29_2024-05-29``."""
        return f"{self.train_validation_set}_{self.start_date}_{self.end_date}"


def filter_as_of(
    readings: DataFrame, pollutants: Sequence[str], as_of: date
) -> DataFrame:
    """Keep readings that exactly match a pollutant, taken at or before the start of ``as_of``."""
    pollutant_df = readings.filter(col("parameter").isin(*pollutants))
    valid_df = filter_valid_timestamps(
        filter_date_range(pollutant_df, date.min, as_of + timedelta(days=1))
    )
    # Dates are cheaper to compare than timestamps, which are only needed for the last day's rows.
    return valid_df.filter(
        (col("day") < as_of) | (col("measured_at") == start_of_day(as_of))
    )


def get_date_ranges(
    readings: DataFrame, pollutants: Sequence[str], as_of: date
) -> DataFrame:
    """Return ``first_day`` and ``last_day`` for each pollutant with readings up to ``as_of``."""
    return (
        filter_as_of(readings, pollutants, as_of)
        .groupBy(col("parameter").alias("pollutant"))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )


def build_validation_windows(date_ranges: DataFrame, split: SplitSettings) -> DataFrame:
    """Build candidate validation windows per date range, flagging those in range as ``kept``.

    Month arithmetic clamps to the end of the month: May 31 minus three months is February 28,
    and adding them back gives May 28.
    """
    months_back = f"window_number * {split.window_months} + {split.sampled_months}"
    return (
        date_ranges.selectExpr(
            "*", f"explode(sequence(0, {split.window_count - 1})) AS window_number"
        )
        .selectExpr("*", f"add_months(last_day, -({months_back})) AS start_date")
        .selectExpr(
            "*",
            f"add_months(start_date, {split.sampled_months}) AS end_date",
            "start_date >= first_day AS kept",
        )
    )


def find_windows(
    readings: DataFrame, split: SplitSettings, pollutants: Sequence[str] = ()
) -> list[TimeWindow]:
    """Compute the windows for the split's pollutant, or for several pollutants in one scan.

    At most ``window_count`` rows per pollutant are collected. Skipped windows and pollutants
    without readings are logged as warnings.
    """
    pollutants = pollutants or [split.pollutant]
    return _split_into_windows(
        get_date_ranges(readings, pollutants, split.as_of), split, pollutants
    )


def find_date_bounds(
    readings: DataFrame, split: SplitSettings, months: Sequence[int] = ()
) -> list[date]:
    """Return the first and last reading dates of the split's pollutant, or an empty list.

    If ``months`` gives the start month of each archive partition, partitions are scanned from both
    ends inwards, so those in the middle are pruned.
    """
    if not months or FOLDER_MONTHS not in readings.columns:
        date_ranges = get_date_ranges(
            readings, [split.pollutant], split.as_of
        ).collect()
        return [day for row in date_ranges for day in (row.first_day, row.last_day)]
    candidate_months = sorted(
        month for month in months if month <= 100 * split.as_of.year + split.as_of.month
    )
    earliest = _scan_date_bounds(readings, split, candidate_months)
    return (
        [earliest[0], _scan_date_bounds(readings, split, candidate_months[::-1])[-1]]
        if earliest
        else []
    )


def _scan_date_bounds(
    readings: DataFrame, split: SplitSettings, months: list[int]
) -> list[date]:
    """Scan partitions in doubling batches and return the first matching batch's date bounds."""
    offset = 0
    while batch := months[offset : 2 * offset + 1]:
        if bounds := find_date_bounds(
            readings.filter(col(FOLDER_MONTHS)["first"].isin(batch)), split
        ):
            return bounds
        offset += len(batch)
    return []


def build_windows(
    spark: SparkSession, days: Sequence[date], split: SplitSettings
) -> list[TimeWindow]:
    """Build the windows for the date range spanned by ``days``."""
    rows = [(split.pollutant, min(days), max(days))] if days else []
    date_ranges = create_small_df(
        spark, rows, "pollutant string, first_day date, last_day date"
    )
    return _split_into_windows(date_ranges, split, [split.pollutant])


def _split_into_windows(
    date_ranges: DataFrame, split: SplitSettings, pollutants: Sequence[str]
) -> list[TimeWindow]:
    candidates = build_validation_windows(date_ranges, split).collect()
    for pollutant in sorted(set(pollutants) - {row.pollutant for row in candidates}):
        log.warning(
            "No %s reading is dated by %s, so it has no windows", pollutant, split.as_of
        )
    windows = []
    for row in sorted(candidates):
        if not row.kept:
            log.warning(
                "Skipped %s window %d: it would start on %s, before the first reading on %s",
                row.pollutant,
                row.window_number,
                row.start_date,
                row.first_day,
            )
            continue
        # Only the oldest windows are ever skipped, so the remaining window numbers are contiguous.
        key = (row.pollutant, row.window_number)
        windows.append(TimeWindow(*key, "training", row.first_day, row.start_date))
        windows.append(TimeWindow(*key, "validation", row.start_date, row.end_date))
    return windows


def windows_to_df(spark: SparkSession, windows: Sequence[TimeWindow]) -> DataFrame:
    """Convert windows to a DataFrame, with each label in the ``cohort`` column."""
    return create_small_df(
        spark, [(*window, window.label) for window in windows], _WINDOW_SCHEMA
    )


def windows_from_df(df: DataFrame) -> list[TimeWindow]:
    """Collect the sorted windows from a DataFrame created by :func:`windows_to_df`."""
    return sorted(TimeWindow(*row) for row in df.select(*TimeWindow._fields).collect())


def get_window_bounds(windows: Sequence[TimeWindow]) -> tuple[date, date]:
    """Return the earliest start and latest end date, or an empty range if there are no windows."""
    start = min((window.start_date for window in windows), default=date.min)
    return start, max((window.end_date for window in windows), default=date.min)


def filter_to_window_bounds(
    readings: DataFrame, windows: Sequence[TimeWindow]
) -> DataFrame:
    """Keep the readings within the overall date range of the windows."""
    return filter_date_range(readings, *get_window_bounds(windows))


def assign_windows(
    df: DataFrame, windows: Sequence[TimeWindow], *extra_columns: str
) -> DataFrame:
    """Explode each row into one row per window containing its ``day``, without a join or shuffle.

    Adds the ``COHORT_KEY`` columns and any ``extra_columns`` from :func:`windows_to_df`. If these
    include ``pollutant``, a row only matches windows whose pollutant appears in its ``parameter``.
    """
    if "pollutant" in extra_columns and windows:
        window_arrays = []
        for pollutant in sorted({window.pollutant for window in windows}):
            matching = _windows_literal(
                [window for window in windows if window.pollutant == pollutant]
            )
            window_arrays.append(
                when(col("parameter").contains(pollutant), matching).otherwise(
                    _windows_literal([])
                )
            )
        candidates = concat(*window_arrays)
    else:
        candidates = _windows_literal(windows)
    return (
        df.withColumn("_window", explode(candidates))
        .filter("day >= _window.start_date AND day < _window.end_date")
        .selectExpr("*", *(f"_window.{name}" for name in (*COHORT_KEY, *extra_columns)))
        .drop("_window")
    )


def _windows_literal(windows: Sequence[TimeWindow]) -> Column:
    records = [window._asdict() | {"cohort": window.label} for window in windows]
    records_json = json.dumps(records, default=date.isoformat)
    return from_json(lit(records_json), f"array<struct<{_WINDOW_SCHEMA}>>")
