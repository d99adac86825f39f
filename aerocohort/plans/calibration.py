"""Simple statistical models: correlations, baselines, calibration, PCA and clustering."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, floor, lit, when

from aerocohort.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    cell_columns,
    in_lon_lat_bounds,
)
from aerocohort.functions.instants import (
    HOUR_MICROS,
    parse_local_instant,
    time_bucket_index,
    extract_local_hour,
)
from aerocohort.models.clusters import cluster_profiles
from aerocohort.models.gains import relative_gains
from aerocohort.models.linear import (
    fit_linear_regressions,
    fit_ridge_models,
    pairwise_correlations,
)
from aerocohort.operators.cleaning import (
    IS_CHEAP_SENSOR,
    IS_FIXED,
    IS_MONITOR,
    clean_readings,
    get_station_readings,
)
from aerocohort.operators.cohorts import select_cohort_readings
from aerocohort.operators.encoders import location_axes, with_pca_coordinates
from aerocohort.operators.joins import skew_join, many_to_many_join, prefilter_by_keys
from aerocohort.operators.proximity import OTHER_PLACE, add_other_prefix, radius_join
from aerocohort.operators.windows import (
    COHORT_KEY,
    IS_TRAINING,
    IS_VALIDATION,
    SET_COLUMN,
    assign_windows,
)
from aerocohort.plans.imagery import daily_cohorts, stored_daily_features
from aerocohort.settings import AOD, DEFAULTS, Settings
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise

log = logging.getLogger(__name__)

RIDGE_BANDS = (
    "optical_depth_047",
    "avg_rad",
    "temperature_2m_above_ground",
    "relative_humidity_2m_above_ground",
    "basic_demographic_characteristics",
)


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    daily_table: str | None = None,
) -> DataFrame:
    """Correlate the daily band means with the target and with each other."""
    daily_features = stored_daily_features(spark, data_dir, settings, daily_table)
    return pairwise_correlations(daily_features, ["value", *settings.band_means])


def location_pca(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each set's coordinates onto the principal axes fitted on its training rows."""
    cohorts = assign_windows(
        *select_cohort_readings(
            Inputs(spark, data_dir).readings(), settings, *COORDINATE_COLUMNS
        )
    )
    location_counts = materialise(
        cohorts.groupBy(*COHORT_KEY, *COORDINATE_COLUMNS).count()
    )
    locations = location_counts.select(SET_COLUMN, *COORDINATE_COLUMNS).distinct()
    return with_pca_coordinates(locations, location_axes(location_counts)).filter(
        "pca_lat IS NOT NULL"
    )


def ridge_baseline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    bands: Sequence[str] = RIDGE_BANDS,
    penalty: float = 0.1,
    daily_table: str | None = None,
) -> DataFrame:
    """Fit a ridge regression per set, log its coefficients, and predict on its validation rows."""
    feature_columns = [f"{band}_mean" for band in bands]
    cohorts = daily_cohorts(spark, data_dir, settings.with_bands(bands), daily_table)
    cohorts = cohorts.dropna(subset=feature_columns)
    models = fit_ridge_models(
        cohorts.filter(IS_TRAINING), SET_COLUMN, feature_columns, "value", penalty
    )
    prediction = lit(None).cast("double")
    for set_id, model in models.items():
        log.info(
            "Set %d: intercept %g, coefficients %s",
            set_id,
            model.intercept,
            model.coefficients,
        )
        prediction = when(col(SET_COLUMN) == set_id, model.prediction()).otherwise(
            prediction
        )
    validation_df = cohorts.filter(IS_VALIDATION).filter(col(SET_COLUMN).isin(*models))
    return validation_df.select(
        SET_COLUMN, *COORDINATE_COLUMNS, "day", "value", prediction.alias("prediction")
    )


def country_aod_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_place_days: int = 30,
    daily_table: str | None = None,
) -> DataFrame:
    """Fit a linear regression of ground-level pollution on aerosol optical depth per country."""
    daily_features = stored_daily_features(
        spark, data_dir, settings.with_bands(AOD.bands), daily_table
    )
    valid_df = daily_features.dropna(subset=["country", "optical_depth_047_mean"])
    return (
        fit_linear_regressions(valid_df, ["country"], "optical_depth_047_mean", "value")
        .filter(col("points") >= min_place_days)
        .withColumnRenamed("points", "place_days")
    )


def sensor_calibration(
    spark: SparkSession, data_dir: str, radius_m: float = 500, min_hours: int = 12
) -> DataFrame:
    """Fit a linear calibration of each low-cost sensor's hourly means to each nearby monitor's."""
    readings = Inputs(spark, data_dir).readings()
    fixed_readings = readings.filter(IS_FIXED).filter(
        f"{IS_CHEAP_SENSOR} OR {IS_MONITOR}"
    )
    hour = time_bucket_index(col("measured_at"), HOUR_MICROS).alias("hour")
    hourly_means = materialise(
        clean_readings(fixed_readings, *COORDINATE_COLUMNS, "sourcetype", hour, "value")
        .filter(in_lon_lat_bounds())
        .groupBy(*COORDINATE_COLUMNS, "sourcetype", "hour")
        .agg(avg("value").alias("value"))
    )
    sensors = hourly_means.filter(IS_CHEAP_SENSOR).drop("sourcetype")
    monitors = add_other_prefix(
        hourly_means.filter(IS_MONITOR).drop("sourcetype"), "value"
    )
    locations = materialise(
        hourly_means.select(*COORDINATE_COLUMNS, "sourcetype").distinct()
    )
    sensor_locations, monitor_locations = (
        locations.filter(predicate).select(*COORDINATE_COLUMNS)
        for predicate in (IS_CHEAP_SENSOR, IS_MONITOR)
    )
    pairs = materialise(
        radius_join(sensor_locations, add_other_prefix(monitor_locations), radius_m)
    )
    sensor_hours = many_to_many_join(
        prefilter_by_keys(sensors, pairs, COORDINATE_COLUMNS), pairs, COORDINATE_COLUMNS
    )
    regressions = fit_linear_regressions(
        skew_join(sensor_hours, monitors, [*OTHER_PLACE, "hour"]),
        [*COORDINATE_COLUMNS, *OTHER_PLACE],
        "value",
        "other_value",
        expr("sqrt(avg(pow(value - other_value, 2))) AS rmse_before"),
    )
    return regressions.filter(col("points") >= min_hours).selectExpr(
        *COORDINATE_COLUMNS,
        "other_x AS monitor_x",
        "other_y AS monitor_y",
        "points AS shared_hours",
        "slope",
        "intercept",
        "rmse_before",
        "least(rmse, rmse_before) AS rmse_after",
    )


def station_relative_gains(
    spark: SparkSession, data_dir: str, area_m: float = 27_830, iterations: int = 10
) -> DataFrame:
    """Estimate each station's gain relative to other stations in the same grid cell and day."""
    positive_readings = Inputs(spark, data_dir).readings().filter("value > 0")
    readings = get_station_readings(positive_readings, *cell_columns(area_m), "day")
    return relative_gains(readings, [*CELL_COLUMNS, "day"], iterations)


def daily_rhythm_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3, blocks: int = 8
) -> DataFrame:
    """Cluster stations by their diurnal profile in local time.

    A station's profile is its mean per time-of-day block, normalised by the mean of those means.
    """
    local_time = col("date.local")
    readings = (
        Inputs(spark, data_dir)
        .readings()
        .filter(parse_local_instant(local_time).isNotNull())
    )
    block = floor(extract_local_hour(local_time) * blocks / 24).alias("block")
    block_means_sql = ", ".join(
        f"avg(IF(block = {i}, value, NULL))" for i in range(blocks)
    )
    profiles = materialise(
        get_station_readings(readings, block)
        .groupBy("location")
        .agg(
            expr("count(*) AS reading_count"),
            expr(f"array({block_means_sql}) AS means"),
        )
        .withColumn(
            "level", expr(f"aggregate(means, 0D, (sum, mean) -> sum + mean) / {blocks}")
        )
        .filter("level > 0")
        .withColumn("profile", expr("transform(means, mean -> mean / level)"))
        .drop("means", "level")
    )
    return cluster_profiles(profiles, blocks, clusters).select(
        "location", "reading_count", "cluster_id", "distance"
    )
