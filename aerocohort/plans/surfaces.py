"""Daily pollution surfaces, kriged from station readings and aerosol optical depth (AOD).

Errors grow with concentration, so the model is fitted on log-transformed values. Estimates are
therefore medians, and their 95% intervals extend further above the estimate than below it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull

from aerocohort.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    cell_centre,
    cell_columns,
    in_lon_lat_bounds,
)
from aerocohort.models.kriging import KrigingModel, Neighbourhood
from aerocohort.operators.cleaning import clean_readings
from aerocohort.operators.sampling import with_nearest_clear_cell
from aerocohort.plans.rasters import aod_gap_fill
from aerocohort.settings import AOD
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise, create_small_df

log = logging.getLogger(__name__)

NEIGHBOURHOOD = Neighbourhood()

# Stations outside the gap-filled imagery use the AOD of the nearest cloud-free cell in this radius.
CLEAR_RADIUS_CELLS = 3

_SURFACE_SCHEMA = (
    "x double, y double, day date, aod double, stations int, trend double, estimate double, "
    "low double, high double"
)


def kriged_daily_surface(
    spark: SparkSession, data_dir: str, neighbourhood: Neighbourhood = NEIGHBOURHOOD
) -> DataFrame:
    """Estimate the daily concentration and its 95% interval for cells with imagery or readings.

    ``trend`` is the prediction from AOD alone, and ``estimate`` corrects it using that day's nearby
    ``stations``. With no nearby stations, the two are equal and the interval is widest. In cloud
    gaps, ``aod`` is filled inward from the edge; if that fails, it is null and the trend falls back
    to the baseline concentration. The fitted model is logged.
    """
    cells = _build_daily_cells(spark, data_dir)
    stations = cells.filter("value IS NOT NULL")
    model = KrigingModel.fit(stations, neighbourhood)
    log.info("Fitted %s", model)
    if model is None:
        return create_small_df(spark, [], _SURFACE_SCHEMA)
    return _invert_log_transform(model.predict(cells.drop("value"), stations))


def kriging_cross_validation(
    spark: SparkSession, data_dir: str, neighbourhood: Neighbourhood = NEIGHBOURHOOD
) -> DataFrame:
    """Return a leave-one-out estimate and the observed ``value`` for each measured cell and day."""
    stations = _build_daily_cells(spark, data_dir).filter("value IS NOT NULL")
    model = KrigingModel.fit(stations, neighbourhood)
    if model is None:
        return create_small_df(spark, [], f"{_SURFACE_SCHEMA}, value double")
    predictions = model.predict(stations, stations, skip_own=True)
    return _invert_log_transform(predictions, "expm1(value) AS value")


def _log1p_sql(column: str) -> str:
    return f"log1p(IF({column} < 0, 0D, {column}))"


def _invert_log_transform(predictions: DataFrame, *extra_exprs: str) -> DataFrame:
    log_scale_exprs = {
        "trend": "trend",
        "estimate": "estimate",
        "low": "estimate - 1.96 * standard_error",
        "high": "estimate + 1.96 * standard_error",
    }
    return predictions.selectExpr(
        *COORDINATE_COLUMNS,
        "day",
        "expm1(aod) AS aod",
        "stations",
        *(
            f"greatest(expm1({expr}), 0D) AS {name}"
            for name, expr in log_scale_exprs.items()
        ),
        *extra_exprs,
    )


def _build_daily_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily log-scale AOD and concentration, where available, keyed by cell centre."""
    inputs = Inputs(spark, data_dir)
    keys = [*CELL_COLUMNS, "day"]
    centre = cell_centre(AOD.resolution_m)
    readings = clean_readings(
        inputs.readings(), *cell_columns(AOD.resolution_m), "day", "value"
    )
    cell_means = (
        readings.groupBy(*keys).agg(avg("value").alias("value")).withColumns(centre)
    )
    stations = with_nearest_clear_cell(
        cell_means.filter(in_lon_lat_bounds()),
        inputs.pixels(AOD),
        AOD,
        CLEAR_RADIUS_CELLS,
    ).select(*cell_columns(AOD.resolution_m), "day", "value", "clear")
    log_aod = _log1p_sql("nvl(aod, clear.value)")
    return materialise(
        stations.join(aod_gap_fill(spark, data_dir), keys, "full")
        .withColumns(centre)
        .filter(in_lon_lat_bounds() & isnotnull("day"))
        .selectExpr(
            *COORDINATE_COLUMNS,
            "day",
            f"{log_aod} AS aod",
            f"{_log1p_sql('value')} AS value",
        )
    )
