"""Regression kriging: a linear trend in aerosol optical depth (AOD) plus kriged residuals.

Residuals are interpolated from nearby stations on the same day.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    coalesce,
    col,
    cos,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from aerocohort.functions.geo import COORDINATE_COLUMNS, to_cartesian
from aerocohort.kernels.kriging import krige
from aerocohort.operators.proximity import (
    OTHER_PLACE,
    add_other_prefix,
    partitioned_radius_join,
    radius_join,
)
from aerocohort.session import estimate_task_count

NUM_LAG_BINS = 25

# Minimum nugget as a fraction of the variance, which keeps every kriging system well conditioned.
MIN_NUGGET_RATIO = 0.01

# Approximate memory footprint of a target and its blocks, as a multiple of one reading.
_TARGET_WEIGHT = 4

_DIFFERENT_LOCATION_SQL = "x != other_x OR y != other_y"


@dataclass(frozen=True)
class Neighbourhood:
    """Search neighbourhood that aggregates all stations in a radius into a bounded set of blocks.

    A block is one sector of a ring. The radius halves with each ring inwards, so nearby stations
    contribute individually while distant ones, which have less influence, are averaged.
    """

    radius_m: float = 50_000
    rings: int = 8
    sectors: int = 6

    def block(self) -> list[Column]:
        """Return the ``ring`` and ``sector`` columns for the neighbour in a pair of locations."""
        ring_index = floor(log2(self.radius_m / greatest("distance_m", lit(1.0))))
        east = sin(radians(col("other_x") - col("x"))) * cos(radians("other_y"))
        bearing_turns = atan2(east, radians(col("other_y") - col("y"))) / math.tau
        return [
            least(ring_index, lit(self.rings - 1)).alias("ring"),
            pmod(floor(bearing_turns * self.sectors), self.sectors).alias("sector"),
        ]


@dataclass(frozen=True)
class KrigingModel:
    """Model of ``value = intercept + slope * aod + residual`` with correlated same-day residuals.

    Two residuals at distance h have covariance ``sill * exp(-h / range_m)``, and each has variance
    ``sill + nugget``. A missing AOD is imputed with the mean, which increases the standard error.
    """

    intercept: float
    slope: float
    sill: float
    nugget: float
    range_m: float
    neighbourhood: Neighbourhood
    aod_mean: float = 0.0
    aod_variance: float = 0.0

    @classmethod
    def fit(cls, stations_df: DataFrame, neighbourhood: Neighbourhood) -> Self | None:
        """Fit the model on ``value`` and ``aod``, or return None if the input is empty.

        ``stations_df`` must be materialised and unique by coordinates and ``day``.
        """
        count, aod_count, mean, variance, slope, aod_mean, aod_variance = (
            stations_df.selectExpr(
                "count(*)",
                "count(aod)",
                "avg(value)",
                "var_pop(value)",
                "zeroifnull(regr_slope(value, aod))",
                "zeroifnull(avg(aod))",
                "zeroifnull(var_pop(aod))",
            ).first()
        )
        if not count:
            return None
        variance = max(variance - slope**2 * aod_variance * aod_count / count, 1e-9)
        intercept = mean - slope * aod_mean
        model = cls(
            intercept, slope, 0.0, variance, 1.0, neighbourhood, aod_mean, aod_variance
        )
        lags = _covariance_by_lag(model._residuals(stations_df), neighbourhood)
        sill, range_m = _fit_exponential(lags, (1 - MIN_NUGGET_RATIO) * variance)
        return replace(model, sill=sill, nugget=variance - sill, range_m=range_m)

    def predict(
        self, targets_df: DataFrame, stations_df: DataFrame, skip_own: bool = False
    ) -> DataFrame:
        """Estimate the value at each target.

        ``targets_df`` must be materialised and unique by coordinates and ``day``; ``aod`` may be
        null. Adds the number of ``stations`` used, the linear ``trend``, the ``estimate`` and its
        ``standard_error``. With ``skip_own``, a station at the target's coordinates is excluded.
        """
        sill = self.sill
        nugget = self.nugget
        range_m = self.range_m

        @arrow_udf("residual double, explained double")
        def krige_udf(blocks: pa.Array) -> pa.Array:
            return krige(blocks, sill, nugget, range_m)

        offsets = (
            avg(station - target).alias(name)
            for name, target, station in zip(
                ("dx", "dy", "dz"), to_cartesian(), to_cartesian(*OTHER_PLACE)
            )
        )
        residual = avg("other_residual").alias("residual")
        block = when(col("counts"), struct(*offsets, residual, F.count("*").alias("n")))
        imputation_var = when(
            isnull("aod"), self.slope**2 * self.aod_variance
        ).otherwise(0.0)
        prediction_var = sill + nugget + imputation_var - col("solved.explained")
        neighbours_df = add_other_prefix(self._residuals(stations_df), "residual")
        radius_m = self.neighbourhood.radius_m
        num_tasks = estimate_task_count(targets_df, _TARGET_WEIGHT)
        pairs_df, partition_cols = partitioned_radius_join(
            targets_df, neighbours_df, radius_m, num_tasks, ["day"]
        )
        return (
            pairs_df.withColumn(
                "counts",
                expr(_DIFFERENT_LOCATION_SQL if skip_own else "distance_m IS NOT NULL"),
            )
            .groupBy(
                *partition_cols,
                *targets_df.columns,
                "counts",
                *self.neighbourhood.block(),
            )
            .agg(block.alias("block"))
            .groupBy(*partition_cols, *targets_df.columns)
            .agg(
                expr("sort_array(collect_list(block)) AS blocks"),
                expr("sum(block.n) AS n"),
            )
            .withColumn("solved", krige_udf("blocks"))
            .select(
                *targets_df.columns,
                expr("int(zeroifnull(n)) AS stations"),
                self._trend().alias("trend"),
                (self._trend() + col("solved.residual")).alias("estimate"),
                sqrt(prediction_var).alias("standard_error"),
            )
        )

    def _trend(self) -> Column:
        return self.intercept + self.slope * coalesce("aod", lit(self.aod_mean))

    def _residuals(self, stations_df: DataFrame) -> DataFrame:
        return stations_df.select(
            *COORDINATE_COLUMNS, "day", (col("value") - self._trend()).alias("residual")
        )


def _covariance_by_lag(
    residuals_df: DataFrame, neighbourhood: Neighbourhood
) -> np.ndarray:
    """Return the mean distance, covariance and pair count for each lag bin."""
    lags_df = (
        radius_join(
            residuals_df,
            add_other_prefix(residuals_df, "residual"),
            neighbourhood.radius_m,
            ["day"],
        )
        .filter(_DIFFERENT_LOCATION_SQL)
        .groupBy(floor(col("distance_m") * NUM_LAG_BINS / neighbourhood.radius_m))
        .agg(avg("distance_m"), expr("avg(residual * other_residual)"), F.count("*"))
    )
    return np.array([lag[1:] for lag in sorted(lags_df.collect())]).reshape(-1, 3)


def _fit_exponential(lags: np.ndarray, max_sill: float) -> tuple[float, float]:
    """Find the sill and range (500 m to 1,000 km) that minimise the pair-weighted squared error."""
    distance, covariance, weights = lags.T
    ranges = np.geomspace(500, 1_000_000, 100)
    decay = np.exp(-distance / ranges[:, None])
    fitted = (
        (decay * covariance)
        @ weights
        / np.maximum(decay**2 @ weights, np.finfo(float).tiny)
    )
    sills = fitted.clip(0, max_sill)
    best_index = np.argmin((sills[:, None] * decay - covariance) ** 2 @ weights)
    return float(sills[best_index]), float(ranges[best_index])
