"""Next-day concentration forecasts per location, using only data up to the previous day."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    expm1,
    expr,
    greatest,
    lead,
    least,
    lit,
    log1p,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.models.linear import fit_ridge_models
from aerocohort.operators.cleaning import deduplicate_readings, filter_valid_readings
from aerocohort.operators.sampling import with_band_means
from aerocohort.operators.windows import (
    IS_TRAINING,
    IS_VALIDATION,
    SET_COLUMN,
    assign_windows,
    find_windows,
)
from aerocohort.settings import AOD, DEFAULTS, WEATHER, FilterSettings, Settings
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise

log = logging.getLogger(__name__)

# Window lengths, in days, of the rolling mean features used alongside the expanding mean.
RECENT_DAYS = (2, 7, 28)

# Use a one-day sampling period so imagery from the forecast day cannot leak into the features.
_SAME_DAY_COLLECTIONS = tuple(
    replace(collection, period_days=1) for collection in (AOD, WEATHER)
)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    penalty: float = 0.02,
) -> DataFrame:
    """Backtest next-day forecasts per location against persistence and training-mean baselines.

    One ridge regression per set predicts the day-over-day log change from the previous day's
    deviation from the location's history, aerosol optical depth and weather. A day is forecast only
    if the previous day has readings. Mean absolute errors are logged for each set.
    """
    inputs = Inputs(spark, data_dir)
    lag_features = materialise(_build_lag_features(inputs, settings.filters))
    cohort_rows = assign_windows(
        lag_features, find_windows(inputs.readings(), settings.split)
    )
    log_change = log1p("value") - log1p("persistence")
    training = cohort_rows.filter(IS_TRAINING).withColumn("change", log_change)
    feature_columns = [
        name for name in lag_features.columns if name.startswith("input_")
    ]
    baselines = dict(training.groupBy(SET_COLUMN).avg("value").collect())
    predicted_change = baseline = lit(None).cast("double")
    for set_id, model in fit_ridge_models(
        training, SET_COLUMN, feature_columns, "change", penalty
    ).items():
        predicted_change = when(
            col(SET_COLUMN) == set_id, model.prediction()
        ).otherwise(predicted_change)
    for set_id, mean in baselines.items():
        baseline = when(col(SET_COLUMN) == set_id, mean).otherwise(baseline)
    raw_forecast = expm1(log1p("persistence") + zeroifnull(predicted_change))
    forecast = least(
        greatest(raw_forecast, lit(0.0)), lit(settings.filters.extreme_value)
    )
    validation = cohort_rows.filter(IS_VALIDATION).filter(
        col(SET_COLUMN).isin(*baselines)
    )
    predictions = (
        "persistence",
        baseline.alias("baseline"),
        forecast.alias("forecast"),
    )
    result = validation.select(
        SET_COLUMN, *COORDINATE_COLUMNS, "day", "value", *predictions
    )
    mae_exprs = (
        expr(f"avg(abs(value - {name}))")
        for name in ("forecast", "persistence", "baseline")
    )
    for row in sorted(result.groupBy(SET_COLUMN).agg(*mae_exprs).collect()):
        log.info(
            "Set %d: forecast MAE %.3f, persistence MAE %.3f, baseline MAE %.3f", *row
        )
    return result


def _build_lag_features(inputs: Inputs, filters: FilterSettings) -> DataFrame:
    """Build non-null lag features for each location-day that has readings on the previous day."""
    valid_readings = filter_valid_readings(inputs.readings(), filters)
    daily_readings = (
        deduplicate_readings(
            valid_readings, *COORDINATE_COLUMNS, "day", "measured_at", "value"
        )
        .groupBy(*COORDINATE_COLUMNS, "day")
        .agg(
            expr("avg(value) AS value"),
            expr("max(struct(measured_at, value)).value AS last"),
        )
    )
    window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(unix_date("day"))
    log_value = log1p("value")
    features = {
        "last": log1p("last") - log_value,
        "usual": avg(log_value).over(window) - log_value,
    }
    for days in RECENT_DAYS:
        features[f"{days}_days"] = (
            avg(log_value).over(window.rangeBetween(1 - days, 0)) - log_value
        )
    for band in (*AOD.bands, *WEATHER.bands):
        scaled = asinh(f"{band}_mean")
        features[band] = zeroifnull(scaled - avg(scaled).over(window))
    return (
        with_band_means(daily_readings, inputs.imagery(_SAME_DAY_COLLECTIONS))
        .withColumns({f"input_{name}": column for name, column in features.items()})
        .withColumn("next", lead(struct("day", "value")).over(window))
        .filter("next.day = day + 1")
        .selectExpr(
            *COORDINATE_COLUMNS,
            "next.*",
            "value AS persistence",
            *(f"input_{name}" for name in features),
        )
    )
