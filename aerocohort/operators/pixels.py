"""Convert raw pixel rows to typed samples on a collection's grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from aerocohort.functions.geo import CELL_COLUMNS, point_to_cell, is_finite_point
from aerocohort.functions.instants import day_of_epoch_millis, from_epoch_millis
from aerocohort.functions.numbers import parse_number
from aerocohort.settings import Collection


def filter_complete_pixels(pixels: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Keep pixels with a non-null raw value in every band."""
    return pixels.filter(" AND ".join(f"`{band}` IS NOT NULL" for band in bands))


def parse_located_pixels(pixels: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Keep pixels with finite coordinates and a time, and parse bands (null if non-numeric)."""
    return pixels.filter(
        is_finite_point("longitude", "latitude") & isnotnull("time")
    ).withColumns({band: parse_number(col(band)) for band in bands})


def filter_valid_pixels(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Keep pixels with all bands, finite coordinates and a time, and parse their bands.

    Rows are filtered before parsing, so a non-numeric value nulls only its own band.
    """
    return parse_located_pixels(
        filter_complete_pixels(pixels, collection.bands), collection.bands
    )


def to_typed_samples(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Return the coordinates, ``time``, ``datetime`` and bands of valid pixels."""
    datetime = from_epoch_millis(col("time")).alias("datetime")
    return filter_valid_pixels(pixels, collection).select(
        "longitude", "latitude", "time", datetime, *collection.bands
    )


def with_grid_cell(pixels: DataFrame, resolution_m: float) -> DataFrame:
    """Add each pixel's ``day`` and its grid cell at the given resolution."""
    return pixels.withColumns(
        point_to_cell(resolution_m, "longitude", "latitude")
        | {"day": day_of_epoch_millis(col("time"))}
    )


def to_gridded_pixels(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Return valid pixels with their ``day`` and grid cell at the collection's resolution."""
    return with_grid_cell(
        filter_valid_pixels(pixels, collection), collection.resolution_m
    )


def extract_primary_band(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Return the first band's non-null values as ``value``, with cell, ``time`` and ``day``."""
    return (
        to_gridded_pixels(pixels, collection)
        .selectExpr(*CELL_COLUMNS, "time", "day", f"`{collection.bands[0]}` AS value")
        .filter("value IS NOT NULL")
    )


def compute_cell_means(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Compute ``<band>_mean`` per cell across all timestamps."""
    return (
        to_gridded_pixels(pixels, collection)
        .groupBy(*CELL_COLUMNS)
        .agg(*(avg(band).alias(f"{band}_mean") for band in collection.bands))
    )
