"""Reports on windows and cohorts: bounds, row counts and distribution comparisons."""

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.operators.categories import category_codes, with_category_codes
from aerocohort.operators.cohorts import (
    ROW_KEY,
    build_cohorts,
    select_cohort_readings,
    fill_missing_windows,
    count_readings_per_window,
)
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.ordered import quantile, rank_values, running_totals
from aerocohort.operators.windows import (
    COHORT_KEY,
    IS_TRAINING,
    IS_VALIDATION,
    SET_COLUMN,
    assign_windows,
    get_date_ranges,
    find_windows,
    build_validation_windows,
)
from aerocohort.plans.stages import load_or_build_cohorts
from aerocohort.settings import DEFAULTS, POLLUTANTS, Settings
from aerocohort.sources.database import Database
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, resolve_output_folder

MONTHLY_BACKTEST = DEFAULTS.with_split(
    window_months=1, sampled_months=1, window_count=48
)

_TRAINING_ROWS = f"count_if({IS_TRAINING}) AS training_rows"
_VALIDATION_ROWS = f"count_if({IS_VALIDATION}) AS validation_rows"


def date_bounds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pollutants: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Return each pollutant's first and last reading dates, up to the as-of date."""
    return get_date_ranges(
        Inputs(spark, data_dir).readings(), pollutants, settings.split.as_of
    )


def validation_window(
    spark: SparkSession, data_dir: str, settings: Settings = MONTHLY_BACKTEST
) -> DataFrame:
    """List all candidate validation windows and flag those with enough reading history."""
    date_ranges = date_bounds(spark, data_dir, settings, [settings.split.pollutant])
    return build_validation_windows(date_ranges, settings.split).select(
        "window_number", "start_date", "end_date", "kept"
    )


def cohort_counts(
    spark: SparkSession, data_dir: str, settings: Settings = MONTHLY_BACKTEST
) -> DataFrame:
    """Count rows per backtest window before and after cleaning, and flag empty windows."""
    readings = Inputs(spark, data_dir).readings()
    counts = count_readings_per_window(
        readings, find_windows(readings, settings.split), settings.filters
    )
    return counts.selectExpr(
        *COHORT_KEY, "cohort", "raw_rows", "clean_rows", "raw_rows = 0 AS is_empty"
    )


def cohort_date_bounds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    date_column: str = "timestamp_utc",
    database: Database | None = None,
) -> DataFrame:
    """Return the time range of the stored cohorts, which the imagery must cover.

    If ``database`` is given, the aggregation is pushed down and only one row is transferred.
    """
    return load_or_build_cohorts(
        spark, data_dir, settings, cohort_table, [date_column], database
    ).agg(
        F.min(date_column).alias("first_timestamp"),
        F.max(date_column).alias("last_timestamp"),
    )


def cohort_extents(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Return each stored cohort's row count, and the time range and bounding box for its imagery.

    If ``database`` is given, the aggregation is pushed down and one row per cohort is transferred.
    """
    bound_aliases = {
        "timestamp_utc": ("first_timestamp", "last_timestamp"),
        "x": ("west", "east"),
        "y": ("south", "north"),
    }
    bounds = (
        agg_func(column).alias(alias)
        for column, aliases in bound_aliases.items()
        for agg_func, alias in zip((F.min, F.max), aliases)
    )
    cohorts = load_or_build_cohorts(
        spark, data_dir, settings, cohort_table, list(bound_aliases), database
    )
    return cohorts.groupBy(*COHORT_KEY).agg(count("*").alias("row_count"), *bounds)


def multi_pollutant_cohorts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pollutants: Sequence[str] = POLLUTANTS,
    output: str | None = None,
) -> DataFrame:
    """Write and summarise cohorts for several pollutants, each split over its own date range.

    The archive is scanned twice and shuffled once, regardless of the number of pollutants.
    """
    readings = Inputs(spark, data_dir).readings()
    windows = find_windows(readings, settings.split, pollutants)
    other_filters = tuple(
        name for name in settings.filters.enabled if name != "pollutant"
    )
    filters = replace(settings.filters, enabled=other_filters)
    matches_pollutant = reduce(
        operator.or_, map(col("parameter").contains, pollutants), lit(False)
    )
    path = resolve_output_folder(spark, output, "pollutant_cohorts")
    table = StoredTable(spark, path, partition_by=["pollutant"])
    table.replace(
        build_cohorts(readings.filter(matches_pollutant), windows, filters, "pollutant")
    )
    cohort_stats = (
        table.read()
        .groupBy("pollutant", *COHORT_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT x, y) AS places"),
            expr("avg(value) AS mean_value"),
        )
    )
    return fill_missing_windows(cohort_stats, windows, ["row_count", "places"]).drop(
        "start_date", "end_date"
    )


def categorical_index(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
) -> DataFrame:
    """Encode the categorical features of each cohort row, for models that do not use imagery."""
    features = list(dict.fromkeys(settings.features.categorical))
    cohorts = load_or_build_cohorts(spark, data_dir, settings, cohort_table, features)
    codes = LookupTable.store(category_codes(cohorts, features))
    return with_category_codes(cohorts.select(*ROW_KEY, *features), codes, features)


def category_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each category's code with its training and validation row counts."""
    features = list(dict.fromkeys(settings.features.categorical))
    cohort_rows = _build_cohort_rows(spark, data_dir, settings, *features)
    codes = category_codes(
        cohort_rows, features, expr(_TRAINING_ROWS), expr(_VALIDATION_ROWS)
    )
    return codes.select(
        "feature", "category", "code", "training_rows", "validation_rows"
    )


def cohort_value_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics of the target per cohort and country.

    Rows with a null country cover the whole cohort. The median and 95th percentile are exact.
    """
    keys = [*COHORT_KEY, "country"]
    readings, windows = select_cohort_readings(
        Inputs(spark, data_dir).readings(),
        settings,
        "country",
        "value",
        *COORDINATE_COLUMNS,
    )
    cohort_rows = assign_windows(materialise(readings), windows).withColumn(
        "country", expr("explode(array(country, NULL))")
    )
    summary_stats = cohort_rows.groupBy(struct(*keys).alias("key")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT x, y) AS places"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS sd_value"),
    )
    quantiles = (
        rank_values(cohort_rows.groupBy(*keys, "value").count(), keys)
        .groupBy(struct(*keys).alias("key"))
        .agg(quantile(0.5).alias("median_value"), quantile(0.95).alias("p95_value"))
    )
    return summary_stats.join(quantiles, "key").select("key.*", "*").drop("key")


def cohort_place_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each location appears in a set's training data, validation data or both."""
    first_validation_day = f"min(IF({IS_VALIDATION}, day, NULL))"
    last_training_day = f"max(IF({IS_TRAINING}, day, NULL))"
    status = f"""CASE WHEN every({IS_TRAINING}) THEN 'training_only'
                      WHEN every({IS_VALIDATION}) THEN 'validation_only' ELSE 'both' END"""
    return (
        _build_cohort_rows(spark, data_dir, settings, *COORDINATE_COLUMNS)
        .groupBy(SET_COLUMN, *COORDINATE_COLUMNS)
        .agg(
            expr(_TRAINING_ROWS),
            expr(_VALIDATION_ROWS),
            expr(status).alias("status"),
            expr(f"datediff({first_validation_day}, {last_training_day}) AS gap_days"),
        )
    )


def cohort_value_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure target drift between training and validation, per set and country.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    keys = [SET_COLUMN, "country"]
    histogram = (
        _build_cohort_rows(spark, data_dir, settings, "country", "value")
        .groupBy(*keys, "value")
        .agg(expr(_TRAINING_ROWS), expr(_VALIDATION_ROWS))
    )
    training_cdf = "training_rows_through / training_rows_total"
    validation_cdf = "validation_rows_through / validation_rows_total"
    return (
        running_totals(histogram, keys, "value", ["training_rows", "validation_rows"])
        .filter("training_rows_total > 0 AND validation_rows_total > 0")
        .groupBy(*keys)
        .agg(
            expr("sum(training_rows) AS training_rows"),
            expr("sum(validation_rows) AS validation_rows"),
            expr("sum(value * training_rows) / sum(training_rows) AS training_mean"),
            expr(
                "sum(value * validation_rows) / sum(validation_rows) AS validation_mean"
            ),
            expr(f"max(abs({training_cdf} - {validation_cdf})) AS max_gap"),
        )
    )


def _build_cohort_rows(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    """Build cohort rows with the given columns directly from the readings archive."""
    return assign_windows(
        *select_cohort_readings(Inputs(spark, data_dir).readings(), settings, *columns)
    )
