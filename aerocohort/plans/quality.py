"""Data quality checks beyond range filters: conflicts, relocations, stuck sensors and outliers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl

from aerocohort.functions.geo import (
    COORDINATE_COLUMNS,
    is_finite_point,
    in_lon_lat_bounds,
)
from aerocohort.functions.instants import (
    start_of_day,
    parse_instant,
    parse_local_instant,
)
from aerocohort.functions.numbers import finite_or_null, is_finite
from aerocohort.operators.cleaning import (
    IS_FIXED,
    deduplicate_readings,
    filter_valid_coordinates,
    filter_valid_timestamps,
    get_station_readings,
    with_coordinates,
)
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.ordered import quantile, rank_values, find_value_runs
from aerocohort.settings import ARCHIVE_END_DATE, EXTREME_VALUE_THRESHOLD
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normality.
MAD_SCALE_FACTOR = 1.4826


def source_quality_profile(
    spark: SparkSession, data_dir: str, as_of: date = ARCHIVE_END_DATE
) -> DataFrame:
    """Count duplicate, incomplete and implausible readings per provider."""
    timestamp = parse_instant(col("date.utc"))
    value = col("value")
    value_or_null = nanvl(value, lit(None))
    has_coordinates = is_finite_point().eqNullSafe(True)
    quality_flags = {
        "no_instant": timestamp.isNull(),
        "future": timestamp > start_of_day(as_of),
        "clock_mismatch": timestamp != parse_local_instant(col("date.local")),
        "no_value": value_or_null.isNull(),
        "negative": value_or_null < 0,
        "extreme": value_or_null > EXTREME_VALUE_THRESHOLD,
        "no_place": ~has_coordinates,
        "off_globe": has_coordinates & ~in_lon_lat_bounds(),
    }
    return (
        with_coordinates(Inputs(spark, data_dir).readings())
        .withColumns(quality_flags)
        .groupBy("unique_id", "sourcename", *quality_flags)
        .count()
        .groupBy("sourcename")
        .agg(
            expr("sum(count) AS delivered"),
            expr("count(*) AS reading_count"),
            *(expr(f"count_if({name}) AS {name}") for name in quality_flags),
        )
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements reported under multiple IDs, which deduplication does not remove."""
    natural_key = ["location", "parameter", "measured_at"]
    value = finite_or_null(col("value")).alias("value")
    return (
        deduplicate_readings(
            _load_sensor_readings(spark, data_dir), *natural_key, value
        )
        .groupBy(*natural_key)
        .agg(
            expr("count(*) AS reading_count"),
            expr("min(unique_id) AS least_id"),
            expr("count(DISTINCT value) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
        .filter("reading_count > 1")
    )


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each fixed station's reported coordinates, with validity intervals."""
    fixed_readings = (
        Inputs(spark, data_dir)
        .readings()
        .filter(f"{IS_FIXED} AND location IS NOT NULL")
    )
    readings = deduplicate_readings(
        filter_valid_timestamps(filter_valid_coordinates(fixed_readings)),
        "location",
        "measured_at",
        *COORDINATE_COLUMNS,
    )
    return find_value_runs(readings, ["location"], COORDINATE_COLUMNS).selectExpr(
        "location",
        "int(run_number) AS run_number",
        *COORDINATE_COLUMNS,
        "reading_count",
        "first_at AS valid_from",
        "next_at AS valid_to",
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive identical values per sensor."""
    sensor_key = ["location", "parameter"]
    finite_readings = _load_sensor_readings(spark, data_dir).filter(
        is_finite(col("value"))
    )
    readings = deduplicate_readings(
        finite_readings, *sensor_key, "measured_at", "value"
    )
    return find_value_runs(readings, sensor_key, ["value"], min_length).select(
        "first_id", *sensor_key, "value", "reading_count", "first_at", "last_at"
    )


def station_value_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Return readings whose absolute robust z-score within their station exceeds ``threshold``.

    Each station's median and median absolute deviation (``spread``) are exact, computed from its
    value counts.
    """
    readings = materialise(get_station_readings(Inputs(spark, data_dir).readings()))
    ranked_values = rank_values(
        readings.groupBy("location", "value").count(), ["location"]
    )
    medians = LookupTable.store(
        ranked_values.groupBy("location").agg(quantile(0.5).alias("median_value"))
    )
    group_keys = ["location", "median_value"]
    deviations = (
        medians.attach(ranked_values.select("location", "value", "count"), ["location"])
        .groupBy(*group_keys, expr("abs(value - median_value) AS value"))
        .agg(F.sum("count").alias("count"))
    )
    station_stats = LookupTable.store(
        rank_values(deviations, group_keys)
        .groupBy(*group_keys)
        .agg(quantile(0.5).alias("spread"))
    )
    z_score = f"try_divide(value - median_value, {MAD_SCALE_FACTOR}D * spread)"
    return (
        station_stats.attach(readings, ["location"])
        .selectExpr(
            "unique_id",
            "location",
            "value",
            "median_value",
            "spread",
            f"{z_score} AS score",
        )
        .filter(F.abs("score") > threshold)
    )


def _load_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that have a location, parameter and valid timestamp, including duplicates."""
    readings = Inputs(spark, data_dir).readings()
    return filter_valid_timestamps(
        readings.filter("location IS NOT NULL AND parameter IS NOT NULL")
    )
