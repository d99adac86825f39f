"""Spatial context of measurement locations: population, land cover, monitors and nearby stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from aerocohort.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    cell_centre,
    point_to_cell,
    in_lon_lat_bounds,
)
from aerocohort.operators.categories import aggregate_mean_and_country
from aerocohort.operators.cleaning import (
    IS_FIXED,
    IS_MONITOR,
    clean_readings,
    filter_valid_readings,
)
from aerocohort.operators.joins import skew_join
from aerocohort.operators.pixels import extract_primary_band
from aerocohort.operators.proximity import (
    OTHER_PLACE,
    add_other_prefix,
    join_neighbour_cells,
    to_millimetres,
    knn_join,
    radius_join,
)
from aerocohort.operators.sites import group_into_sites
from aerocohort.operators.siting import choose_sites
from aerocohort.settings import LANDCOVER, POPULATION
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise


def population_buffers(
    spark: SparkSession, data_dir: str, radii_m: Sequence[int] = (1000, 3000, 5000)
) -> DataFrame:
    """Sum the population within each buffer radius of every measurement location."""
    inputs = Inputs(spark, data_dir)
    locations = materialise(_places(inputs).filter(in_lon_lat_bounds()))
    cells = materialise(_load_population(inputs).filter(in_lon_lat_bounds()))
    buffer_aggs = [
        f"""struct({radius} AS radius_m, count_if(distance_m <= {radius}) AS cells,
                   sum(IF(distance_m <= {radius}, people, 0D)) AS people)"""
        for radius in radii_m
    ]
    return (
        radius_join(locations, add_other_prefix(cells), max(radii_m))
        .unionByName(locations, allowMissingColumns=True)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(expr(f"array({', '.join(buffer_aggs)}) AS buffers"))
        .select(*COORDINATE_COLUMNS, inline("buffers"))
    )


def landcover_shares(
    spark: SparkSession, data_dir: str, radius_cells: int = 5
) -> DataFrame:
    """Compute the share of each land cover class around every location."""
    inputs = Inputs(spark, data_dir)
    locations = materialise(_places(inputs)).withColumns(
        point_to_cell(LANDCOVER.resolution_m)
    )
    class_counts = (
        extract_primary_band(inputs.pixels(LANDCOVER), LANDCOVER)
        .groupBy(*CELL_COLUMNS, col("value").alias("land_class"))
        .count()
    )
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    rank = row_number().over(cell_window.orderBy(desc("pixels"), "land_class"))
    shares = (
        join_neighbour_cells(
            locations.select(*CELL_COLUMNS).distinct(), class_counts, radius_cells
        )
        .groupBy(*CELL_COLUMNS, "land_class")
        .agg(F.sum("count").alias("pixels"))
        .withColumn("share", col("pixels") / F.sum("pixels").over(cell_window))
        .withColumn("is_dominant", rank == 1)
    )
    return skew_join(locations, shares, CELL_COLUMNS).drop(*CELL_COLUMNS)


def population_weighted_exposure(
    spark: SparkSession, data_dir: str, radius_m: float = 10_000
) -> DataFrame:
    """Estimate each country's annual exposure from each population cell's nearest fixed station.

    Population cells lie on a grid, so the radius bounds the join fan-out per station.
    """
    inputs = Inputs(spark, data_dir)
    year = F.year("day").alias("year")
    readings = clean_readings(
        inputs.readings().filter(IS_FIXED),
        *COORDINATE_COLUMNS,
        year,
        "value",
        "country",
    )
    stations = materialise(
        aggregate_mean_and_country(
            readings.filter(in_lon_lat_bounds()), [*COORDINATE_COLUMNS, "year"]
        )
    )
    cells = materialise(_load_population(inputs).filter("people > 0"))
    station = struct(
        to_millimetres("distance_m"), *COORDINATE_COLUMNS, "value", "country"
    )
    return (
        radius_join(stations, add_other_prefix(cells), radius_m)
        .groupBy(*OTHER_PLACE, "people", "year")
        .agg(F.min(station).alias("station"))
        .groupBy("year", "station.country")
        .agg(
            expr("count(*) AS cells"),
            expr("sum(people) AS people"),
            expr("sum(people * station.value) / sum(people) AS exposure"),
        )
    )


def nearest_monitors(
    spark: SparkSession, data_dir: str, count: int = 3, radius_m: float = 50_000
) -> DataFrame:
    """Find the government monitors nearest to each measurement location."""
    locations = materialise(
        filter_valid_readings(Inputs(spark, data_dir).readings())
        .filter(in_lon_lat_bounds())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(expr(f"any({IS_MONITOR}) AS is_monitor"))
    )
    monitors = add_other_prefix(
        locations.filter("is_monitor").select(*COORDINATE_COLUMNS)
    )
    return knn_join(
        locations.select(*COORDINATE_COLUMNS), monitors, count, radius_m, skip_own=True
    ).selectExpr(
        *COORDINATE_COLUMNS,
        "nearness",
        "other_x AS monitor_x",
        "other_y AS monitor_y",
        "distance_m",
    )


def neighbour_interpolation(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 25_000,
    min_distance_m: float = 100,
) -> DataFrame:
    """Interpolate each location's daily mean from neighbours, weighted by inverse squared distance."""
    keys = [*COORDINATE_COLUMNS, "day"]
    daily_means = materialise(
        clean_readings(Inputs(spark, data_dir).readings(), *keys, "value")
        .filter(in_lon_lat_bounds())
        .groupBy(*keys)
        .agg(avg("value").alias("value"))
    )
    # Each location matches itself in the self-join, so those without neighbours stay in the result.
    is_neighbour = expr("x != other_x OR y != other_y")
    distance = greatest("distance_m", lit(float(min_distance_m)))
    return (
        radius_join(
            daily_means, add_other_prefix(daily_means, "value"), radius_m, by=["day"]
        )
        .withColumn("weight", when(is_neighbour, 1 / (distance * distance)))
        .groupBy(*keys, "value")
        .agg(
            expr("count(weight) AS neighbours"),
            expr("sum(weight * other_value) / sum(weight) AS estimate"),
        )
    )


def colocated_sites(
    spark: SparkSession, data_dir: str, link_m: float = 100
) -> DataFrame:
    """Cluster locations into sites, allowing for rounding, small relocations and paired sensors."""
    readings = clean_readings(
        Inputs(spark, data_dir).readings(), *COORDINATE_COLUMNS
    ).filter(in_lon_lat_bounds())
    return group_into_sites(readings.groupBy(*COORDINATE_COLUMNS).count(), link_m)


def monitor_siting(
    spark: SparkSession, data_dir: str, count: int = 10, radius_cells: int = 2
) -> DataFrame:
    """Select new monitor sites to maximise coverage of the currently unmonitored population."""
    inputs = Inputs(spark, data_dir)
    cells = (
        extract_primary_band(inputs.pixels(POPULATION), POPULATION)
        .groupBy(*CELL_COLUMNS)
        .agg(expr("greatest(floor(max(value)), 0) AS people"))
    )
    monitors = filter_valid_readings(inputs.readings().filter(IS_MONITOR))
    monitored_cells = (
        monitors.withColumns(point_to_cell(POPULATION.resolution_m))
        .select(*CELL_COLUMNS)
        .distinct()
    )
    return choose_sites(cells, monitored_cells, count, radius_cells)


def _places(inputs: Inputs) -> DataFrame:
    """Return the distinct coordinates of the valid readings."""
    return (
        filter_valid_readings(inputs.readings()).select(*COORDINATE_COLUMNS).distinct()
    )


def _load_population(inputs: Inputs) -> DataFrame:
    """Load each population cell's centre and ``people`` count, averaged over all dataset releases."""
    return (
        extract_primary_band(inputs.pixels(POPULATION), POPULATION)
        .groupBy(*CELL_COLUMNS)
        .agg(avg("value").alias("people"))
        .withColumns(cell_centre(POPULATION.resolution_m))
        .drop(*CELL_COLUMNS)
    )
