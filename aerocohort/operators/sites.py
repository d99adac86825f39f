"""Group locations into sites using single-linkage clustering."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    greatest,
    lit,
    shiftleft,
    shiftright,
    sqrt,
)

from aerocohort.functions.geo import EARTH_RADIUS_M, to_cartesian
from aerocohort.operators.components import connected_components
from aerocohort.operators.joins import skew_join
from aerocohort.operators.proximity import add_other_prefix, knn_join, radius_join
from aerocohort.sources.workspace import materialise, releases_scratch

_EDGE_COLUMNS = ("node", "other_node")
_BITS_PER_AXIS = 21


def group_into_sites(locations: DataFrame, link_m: float) -> DataFrame:
    """Assign each distinct location, with its ``count`` of readings, to a site.

    A site is identified by its minimum (``x``, ``y``) location. Locations are bucketed into cubes
    small enough that all points in a cube are within ``link_m`` of each other, so the graph has
    one node per cube and no pairwise comparisons are needed within a cube.
    """
    points = materialise(locations.withColumn("node", _cube_id(_cube_side(link_m))))
    cubes = materialise(
        points.groupBy("node")
        .agg(expr("min(struct(x, y)) AS least"), expr("count(*) AS places"))
        .select("node", "least.*", "places")
    )
    components = connected_components(_links(points.drop("count"), cubes, link_m))
    members = materialise(
        skew_join(points, components, ["node"], "left").selectExpr(
            *locations.columns, "nvl(component, node) AS site"
        )
    )
    sites = members.groupBy("site").agg(
        expr("min(struct(x, y)).x AS site_x"),
        expr("min(struct(x, y)).y AS site_y"),
        expr("count(*) AS site_places"),
        expr("sum(count) AS site_readings"),
    )
    return skew_join(members, sites, ["site"]).drop("site", "count")


def _cube_side(link_m: float) -> float:
    """Return the side length of a cube whose diagonal is just under ``link_m``."""
    cube_size = 0.999 * link_m / math.sqrt(3)
    if 2 * EARTH_RADIUS_M / cube_size >= 2**_BITS_PER_AXIS:
        raise ValueError(f"Links of {link_m} m are too short; use at least 11 m")
    return cube_size


def _cube_id(cube_size: float) -> Column:
    """Bit-pack a location's per-axis cube indices into a single ID."""
    return sum(
        shiftleft(
            floor((coordinate + EARTH_RADIUS_M) / cube_size), _BITS_PER_AXIS * axis
        )
        for axis, coordinate in enumerate(to_cartesian())
    )


def _distance_to_cube(cube_id_col: str, cube_size: float) -> Column:
    """Return the Euclidean distance from a location to the nearest point of the given cube."""
    squares = []
    for axis, coordinate in enumerate(to_cartesian()):
        index = shiftright(cube_id_col, _BITS_PER_AXIS * axis) % 2**_BITS_PER_AXIS
        centre_offset = F.abs(coordinate + EARTH_RADIUS_M - (index + 0.5) * cube_size)
        squares.append(greatest(centre_offset - cube_size / 2, lit(0.0)) ** 2)
    return sqrt(sum(squares))


@releases_scratch
def _links(points: DataFrame, cubes: DataFrame, link_m: float) -> DataFrame:
    """Return edges between cubes that have a pair of points within ``link_m`` of each other.

    Most cube pairs are resolved by comparing one representative point per cube. For the rest, each
    point in the first cube that is close enough to the second searches it for a nearest neighbour.
    """
    candidate_edges = materialise(
        radius_join(cubes, add_other_prefix(cubes, "node", "places"), 3 * link_m)
        .filter(
            f"node < other_node AND (distance_m <= {link_m} OR places + other_places > 2)"
        )
        .selectExpr(*_EDGE_COLUMNS, f"distance_m <= {link_m} AS linked")
    )
    unresolved = skew_join(
        points, candidate_edges.filter("NOT linked").select(*_EDGE_COLUMNS), ["node"]
    )
    query_points = unresolved.filter(
        _distance_to_cube("other_node", _cube_side(link_m)) <= link_m
    )
    neighbours = knn_join(
        query_points, add_other_prefix(points, "node"), 1, link_m, by=["other_node"]
    )
    edges = (
        candidate_edges.filter("linked")
        .select(*_EDGE_COLUMNS)
        .union(neighbours.select(*_EDGE_COLUMNS).distinct())
    )
    return materialise(edges)
