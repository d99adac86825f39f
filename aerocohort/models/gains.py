"""Estimate each station's gain relative to others in its area by iterative proportional fitting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from aerocohort.operators.joins import LookupTable, skew_join
from aerocohort.sources.workspace import materialise, releases_scratch


@releases_scratch
def relative_gains(
    readings: DataFrame, area: Sequence[str], iterations: int
) -> DataFrame:
    """Fit ``value`` as ``location gain * area level`` on deduplicated, positive readings.

    An observation is a location's mean in one area. Gains are initialised to 1. Each iteration
    sets every level to ``sum(observed) / sum(gain)``, then every gain to
    ``sum(observed) / sum(level)``. Returns each location's ``gain``, its number of
    ``observations``, and how many of those are in an area ``shared`` with another location.
    """
    links_df = materialise(_links(readings, area))
    # The gain and level tables are the same size in every iteration, so measure them only once.
    gains = LookupTable.store(links_df.groupBy("location").agg(lit(1.0).alias("gain")))
    levels = LookupTable.store(_estimate_area_levels(links_df, gains))
    for _ in range(iterations):
        updated_gains_df = materialise(
            levels.attach(links_df, ["area"], "inner")
            .groupBy("location")
            .agg(
                expr("sum(observed) / sum(level) AS gain"),
                expr("sum(observations) AS observations"),
                expr("count_if(is_shared) AS shared"),
            )
        )
        gains = replace(gains, table=updated_gains_df)
        levels = replace(levels, table=_estimate_area_levels(links_df, gains))
    return gains.table


def _estimate_area_levels(links_df: DataFrame, gains: LookupTable) -> DataFrame:
    return (
        replace(gains, table=gains.table.select("location", "gain"))
        .attach(links_df, ["location"], "inner")
        .groupBy("area")
        .agg(expr("sum(observed) / sum(gain) AS level"))
    )


def _links(readings: DataFrame, area: Sequence[str]) -> DataFrame:
    """Aggregate readings by location and area, keying each area by its minimum reading id.

    A location's unshared areas are equivalent to a single area, so they are merged to reduce the
    rows processed per iteration.
    """
    observations_df = materialise(
        readings.groupBy("location", *area).agg(
            expr("avg(value) AS observed"), expr("min(unique_id) AS least_id")
        )
    )
    areas_df = observations_df.groupBy(*area).agg(
        expr("min(least_id) AS area"), expr("count(*) > 1 AS is_shared")
    )
    return (
        skew_join(observations_df, areas_df, area)
        .groupBy(
            "location", "is_shared", expr("IF(is_shared, area, NULL) AS shared_area")
        )
        .agg(
            expr("min(area) AS area"),
            expr("sum(observed) AS observed"),
            expr("count(*) AS observations"),
        )
        .drop("shared_area")
    )
