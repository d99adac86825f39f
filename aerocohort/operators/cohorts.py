"""Build cohorts: the cleaned, deduplicated readings in each time window."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    shiftright,
    sort_array,
    struct,
)

from aerocohort.functions.geo import is_finite_point
from aerocohort.operators.cleaning import (
    deduplicate_readings,
    finalize_readings,
    filter_valid_timestamps,
    preprocess,
    filter_valid_readings,
    with_coordinates,
)
from aerocohort.operators.filters import passes_filters
from aerocohort.operators.joins import shuffle_join
from aerocohort.operators.windows import (
    COHORT_KEY,
    TimeWindow,
    assign_windows,
    find_windows,
    filter_to_window_bounds,
    windows_to_df,
)
from aerocohort.session import estimate_task_count
from aerocohort.settings import FilterSettings, Settings

log = logging.getLogger(__name__)

ROW_KEY = ("unique_id", *COHORT_KEY)

# A row counts as changed if any of these columns differs.
COMPARED_COLUMNS = ("value", "timestamp_utc", "x", "y")

# A station's readings share a partition if their IDs differ only in this many low-order bits.
_RUN_BITS = 16


def build_cohorts(
    readings: DataFrame,
    windows: Sequence[TimeWindow],
    filters: FilterSettings,
    *extra_columns: str,
    buckets: int | None = None,
) -> DataFrame:
    """Return one row per window and distinct valid reading, with all raw and derived columns.

    Readings are filtered and deduplicated before window assignment, so each is shuffled only once.
    ``extra_columns`` lists additional window columns to include. If ``buckets`` is set, the same
    shuffle also partitions the rows for a table bucketed by reading ID.
    """
    clean_df = clean_and_deduplicate(
        filter_to_window_bounds(readings, windows), filters, buckets
    )
    return assign_windows(clean_df, windows, "cohort", *extra_columns)


def clean_and_deduplicate(
    readings: DataFrame, filters: FilterSettings, buckets: int | None = None
) -> DataFrame:
    """Return deduplicated valid readings with all cohort columns except the window labels.

    Rows are repartitioned before deduplication, so a task holds a bounded number of rows rather
    than its entire input. Partitioning by station improves compression, and high-volume stations
    are further split by ID range. If ``buckets`` is set, rows are hash-partitioned by ID instead.
    """
    valid_df = filter_valid_readings(readings, filters).drop("measured_at")
    if buckets:
        return finalize_readings(
            deduplicate_readings(valid_df.repartition(buckets, "unique_id"))
        )
    keyed_df = valid_df.withColumn("_run", shiftright("unique_id", _RUN_BITS))
    partitioned_df = keyed_df.repartition(
        estimate_task_count(readings), "location", "_run"
    )
    return finalize_readings(deduplicate_readings(partitioned_df).drop("_run"))


def select_cohort_readings(
    readings: DataFrame, settings: Settings, *columns: str
) -> tuple[DataFrame, list[TimeWindow]]:
    """Return the deduplicated cohort readings and the time windows.

    Only ``unique_id``, ``day`` and ``columns`` are selected and shuffled, which is much cheaper
    than building the cohort table. Columns missing from the cleaned readings are ignored.
    """
    windows = find_windows(readings, settings.split)
    clean_df = preprocess(filter_to_window_bounds(readings, windows), settings.filters)
    selected = {"unique_id", "day", *columns}
    return (
        deduplicate_readings(
            clean_df.select([c for c in clean_df.columns if c in selected])
        ),
        windows,
    )


def fill_missing_windows(
    summary: DataFrame, windows: Sequence[TimeWindow], counts: Sequence[str]
) -> DataFrame:
    """Left-join the summary to all windows, filling nulls in the ``counts`` columns with zero."""
    join_keys = [name for name in ("pollutant", *COHORT_KEY) if name in summary.columns]
    windows_df = windows_to_df(summary.sparkSession, windows)
    return windows_df.join(summary, join_keys, "left").fillna(0, counts)


def count_readings_per_window(
    readings: DataFrame, windows: Sequence[TimeWindow], filters: FilterSettings
) -> DataFrame:
    """Count the distinct readings in each window before and after cleaning."""
    is_clean = passes_filters(readings, filters) & is_finite_point()
    in_range_df = with_coordinates(
        filter_valid_timestamps(filter_to_window_bounds(readings, windows))
    )
    daily_counts = (
        deduplicate_readings(in_range_df, "day", is_clean.alias("is_clean"))
        .groupBy("day")
        .agg(expr("count(*) AS raw_rows"), expr("count_if(is_clean) AS clean_rows"))
    )
    window_counts = (
        assign_windows(daily_counts, windows)
        .groupBy(*COHORT_KEY)
        .agg(expr("sum(raw_rows) AS raw_rows"), expr("sum(clean_rows) AS clean_rows"))
    )
    return fill_missing_windows(window_counts, windows, ["raw_rows", "clean_rows"])


def warn_on_empty_windows(cohorts: DataFrame, windows: Sequence[TimeWindow]) -> None:
    """Log a warning for each window whose cohort has no rows."""
    non_empty_keys = {
        tuple(row) for row in cohorts.select(*COHORT_KEY).distinct().collect()
    }
    for window in windows:
        if window.key not in non_empty_keys:
            log.warning("No data for %s window %s", window.cohort_type, window.label)


def count_cohort_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the ``added``, ``removed``, ``changed`` and ``unchanged`` rows in each cohort."""
    num_partitions = max(estimate_task_count(df, weight=0.5) for df in (old_df, new_df))
    old_df, new_df = (
        df.select(
            col("unique_id").alias(f"{version}_id"),
            struct(*COHORT_KEY).alias(f"{version}_cohort"),
            struct(*COMPARED_COLUMNS).alias(version),
        ).repartition(num_partitions, f"{version}_id")
        for version, df in (("old", old_df), ("new", new_df))
    )
    # Compare cohorts with <= and >=, since = would make Spark add the cohort to the shuffle key.
    # Keeping a reading's rows in one partition improves shuffle compression.
    condition = expr(
        "old_id = new_id AND old_cohort <= new_cohort AND old_cohort >= new_cohort"
    )
    cohort = coalesce("old_cohort", "new_cohort")
    return (
        old_df.join(new_df.hint("merge"), condition, "full")
        .groupBy(*(cohort[name].alias(name) for name in COHORT_KEY))
        .agg(
            expr("count_if(old IS NULL) AS added"),
            expr("count_if(new IS NULL) AS removed"),
            expr("count_if(old != new) AS changed"),
            expr("count_if(old = new) AS unchanged"),
            expr("count(new) AS row_count"),
        )
    )


def diff_readings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return readings that were ``corrected`` or changed cohort membership between two versions.

    Each row has the old and new memberships (e.g. ``0_training,1_validation``) and values, which
    are null where the reading is absent. Both the aggregation and the join are keyed on
    ``unique_id``, so tables bucketed by that column need no shuffle.
    """
    return (
        shuffle_join(
            _aggregate_by_reading(old_df, "old"),
            _aggregate_by_reading(new_df, "new"),
            ["unique_id"],
            "full",
        )
        .withColumn("corrected", expr("nvl(old != new, false)"))
        .filter("corrected OR old_cohorts IS DISTINCT FROM new_cohorts")
        .selectExpr(
            "bigint(unique_id) AS unique_id",
            "old_cohorts",
            "new_cohorts",
            "old.value AS old_value",
            "new.value AS new_value",
            "corrected",
        )
    )


def _aggregate_by_reading(cohorts: DataFrame, version: str) -> DataFrame:
    memberships = sort_array(collect_set(concat_ws("_", *COHORT_KEY)))
    dtypes = {
        name: "string" if name == "timestamp_utc" else "double"
        for name in COMPARED_COLUMNS
    }
    values = struct(
        [col(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]
    )
    return cohorts.groupBy("unique_id").agg(
        array_join(memberships, ",").alias(f"{version}_cohorts"),
        F.min(values).alias(version),
    )
