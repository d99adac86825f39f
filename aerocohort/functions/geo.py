"""Points, raster cells and distances. A point is (x, y): longitude and latitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin

from aerocohort.functions.numbers import is_finite

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_319.49

COORDINATE_COLUMNS = ("x", "y")
CELL_COLUMNS = ("cell_x", "cell_y")


def is_finite_point(x: str = "x", y: str = "y") -> Column:
    """Check whether both coordinates are finite, without validating their range."""
    return is_finite(col(x)) & is_finite(col(y))


def in_lon_lat_bounds(x: str = "x", y: str = "y") -> Column:
    """Check whether the coordinates are within the valid longitude and latitude ranges."""
    return (F.abs(x) <= 180) & (F.abs(y) <= 90)


def cell_degrees(resolution_m: float) -> float:
    """Return the raster cell size in degrees."""
    return resolution_m / METRES_PER_DEGREE


def point_to_cell(resolution_m: float, x: str = "x", y: str = "y") -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of the raster cell containing a point."""
    cell_size = cell_degrees(resolution_m)
    return {"cell_x": floor(col(x) / cell_size), "cell_y": floor(col(y) / cell_size)}


def cell_columns(resolution_m: float) -> list[Column]:
    """Return the :func:`point_to_cell` expressions as aliased columns for ``select``."""
    return [index.alias(name) for name, index in point_to_cell(resolution_m).items()]


def cell_centre(resolution_m: float) -> dict[str, Column]:
    """Return the ``x`` and ``y`` coordinates of the centre of cell (``cell_x``, ``cell_y``)."""
    return {
        coord_col: (col(cell_col) + 0.5) * resolution_m / METRES_PER_DEGREE
        for coord_col, cell_col in zip(COORDINATE_COLUMNS, CELL_COLUMNS)
    }


def to_cartesian(x: str = "x", y: str = "y") -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred 3D Cartesian coordinates in metres.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    longitude, latitude = radians(x), radians(y)
    axis_distance = EARTH_RADIUS_M * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    )


def chord_to_arc_distance(chord_m: Column) -> Column:
    """Convert the chord length between two points to their great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * asin(least(chord_m / diameter, lit(1.0)))
