"""Spatial proximity joins that avoid a cross join.

Locations are converted to 3D Cartesian points and bucketed into cubes, so neighbours are found
with an equi-join and the antimeridian and poles need no special handling. The left DataFrame has
its coordinates in ``x`` and ``y``, and the right in ``other_x`` and ``other_y``. The ``by``
columns are additional join keys, and must be the only column names the two sides share.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    when,
)

from aerocohort.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    chord_to_arc_distance,
    to_cartesian,
)
from aerocohort.operators.joins import (
    LookupTable,
    skew_join,
    many_to_many_join,
    shuffle_join,
    salt_hot_keys,
)
from aerocohort.sources.workspace import materialise

OTHER_PLACE = ("other_x", "other_y")

# The nearest-neighbour search scans cubes with up to CUBE_CAPACITY points exhaustively, and
# subdivides denser cubes by _REFINEMENT_FACTOR along each axis.
CUBE_CAPACITY = 256
_REFINEMENT_FACTOR = 4

# Distances are compared to the millimetre, so anything this close to a bound may tie with it.
_TOLERANCE_M = 0.002

_AXES = range(3)
_CUBE_COLUMNS = [f"_cube{axis}" for axis in _AXES]
_POINT_COLUMNS = [f"_point{axis}" for axis in _AXES]
_OTHER_POINT_COLUMNS = [f"_other{axis}" for axis in _AXES]


def add_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    """Prefix the coordinate columns and the given columns with ``other_``."""
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in (*COORDINATE_COLUMNS, *columns)}
    )


def radius_join(
    left: DataFrame, right: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each left location to all right locations within ``radius_m``, adding ``distance_m``.

    Dense cubes are split across tasks. Aggregate the result immediately, so that the pairs stream
    through the tasks that produce them and are never shuffled. Both inputs are read twice.
    """
    cube_size = 2 * radius_m
    probes = _build_probes(left, radius_m, cube_size)
    return _pairs(
        probes,
        _assign_cubes(_with_cartesian_coordinates(right), cube_size),
        radius_m,
        by,
    )


def partitioned_radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    num_partitions: int,
    by: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Run a left outer :func:`radius_join` that keeps each left row's pairs in one partition.

    Returns the pairs and their partitioning columns. Grouping by keys that include those columns
    and ``by`` needs no further shuffle. Unmatched left rows are kept with nulls. Only ``right`` is
    replicated, so it should be the smaller input.
    """
    cube_size = 2 * radius_m
    join_keys = [*by, *_CUBE_COLUMNS]
    left_points = _assign_cubes(
        left.withColumns(dict(zip(_POINT_COLUMNS, to_cartesian()))),
        cube_size,
        _POINT_COLUMNS,
    )
    right_points = _explode_cubes_in_radius(
        _with_cartesian_coordinates(right), _OTHER_POINT_COLUMNS, radius_m, cube_size
    )
    left_points, right_points, salt_cols = salt_hot_keys(
        left_points, right_points, join_keys
    )
    left_points, right_points = (
        df.repartition(num_partitions, *join_keys, *salt_cols)
        for df in (left_points, right_points)
    )
    right_aliases = {name: f"_their_{name}" for name in (*join_keys, *salt_cols)}
    join_conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    join_conditions += [
        _chord_distance() <= col("_reach"),
        chord_to_arc_distance(_chord_distance()) <= radius_m,
    ]
    pairs = (
        left_points.join(
            right_points.withColumnsRenamed(right_aliases).hint("merge"),
            join_conditions,
            "left",
        )
        .withColumn(
            "distance_m",
            when(isnotnull("_reach"), chord_to_arc_distance(_chord_distance())),
        )
        .drop(*right_aliases.values(), *_POINT_COLUMNS, *_OTHER_POINT_COLUMNS, "_reach")
    )
    return pairs, [*_CUBE_COLUMNS, *salt_cols]


def knn_join(
    left: DataFrame,
    right: DataFrame,
    k: int,
    radius_m: float,
    by: Sequence[str] = (),
    skip_own: bool = False,
) -> DataFrame:
    """Find each left location's ``k`` nearest neighbours within a radius, ranked by ``nearness``.

    Distances are compared to the millimetre, with ties broken by lowest longitude, then latitude.
    Locations must be unique within each input and ``by`` group. ``skip_own`` excludes matches
    with identical coordinates.

    The search is exact but avoids scanning dense cubes exhaustively: they are subdivided, and each
    location probes only the sub-cubes that could still contain one of its nearest neighbours.
    """
    cube_size = _REFINEMENT_FACTOR * radius_m
    join_keys = [*by, *_CUBE_COLUMNS]
    probes = _build_probes(left, radius_m, cube_size)
    points = _assign_cubes(_with_cartesian_coordinates(right), cube_size)
    candidate_dfs = []
    while cube_size > _TOLERANCE_M:
        dense_cubes = (
            points.groupBy(*join_keys).count().filter(f"count > {CUBE_CAPACITY}")
        )
        if dense_cubes.isEmpty():
            break
        flagged = materialise(LookupTable.store(dense_cubes).attach(points, join_keys))
        candidate_dfs.append(
            _pairs(probes, flagged.filter("count IS NULL").drop("count"), radius_m, by)
        )
        cube_size /= _REFINEMENT_FACTOR
        points = flagged.filter("count IS NOT NULL").drop("count")
        probes = materialise(_descend(probes, points, cube_size, k + skip_own, by))
        points = _assign_cubes(points, cube_size)
    candidate_dfs.append(_pairs(probes, points, radius_m, by))
    candidates = reduce(DataFrame.unionByName, candidate_dfs)
    if skip_own:
        candidates = candidates.filter("x != other_x OR y != other_y")
    rank_window = Window.partitionBy(*by, *COORDINATE_COLUMNS).orderBy(
        to_millimetres("distance_m"), *OTHER_PLACE
    )
    return candidates.withColumn("nearness", row_number().over(rank_window)).filter(
        f"nearness <= {k}"
    )


def to_millimetres(distance_col: str) -> Column:
    """Convert a distance in metres to the nearest whole millimetre."""
    return floor(col(distance_col) * 1000 + 0.5)


def join_neighbour_cells(
    left: DataFrame, right: DataFrame, radius_cells: int, by: Sequence[str] = ()
) -> DataFrame:
    """Join each left raster cell to the right cells within ``radius_cells`` along both axes.

    Both inputs have ``cell_x`` and ``cell_y``; the right side's are renamed to ``other_cell_x``
    and ``other_cell_y``. Cells are joined on square blocks, so there are no hot join keys as long
    as the number of rows per cell is bounded.
    """
    block_size = 2 * radius_cells + 1
    for name in CELL_COLUMNS:
        low = f"try_subtract({name}, {radius_cells})"
        high = f"try_add({name}, {radius_cells})"
        blocks = f"explode(sequence(floor({low} / {block_size}), floor({high} / {block_size})))"
        left = left.selectExpr("*", f"{blocks} AS _block_{name}")
        right = right.selectExpr("*", f"floor({name} / {block_size}) AS _block_{name}")
    blocks = [f"_block_{name}" for name in CELL_COLUMNS]
    right = right.withColumnsRenamed({name: f"other_{name}" for name in CELL_COLUMNS})
    return (
        shuffle_join(left, right, [*blocks, *by])
        .filter(
            " AND ".join(
                f"abs({name} - other_{name}) <= {radius_cells}" for name in CELL_COLUMNS
            )
        )
        .drop(*blocks)
    )


def _with_cartesian_coordinates(right: DataFrame) -> DataFrame:
    return right.withColumns(
        dict(zip(_OTHER_POINT_COLUMNS, to_cartesian(*OTHER_PLACE)))
    )


def _assign_cubes(
    points: DataFrame, cube_size: float, axis_cols: Sequence[str] = _OTHER_POINT_COLUMNS
) -> DataFrame:
    return points.withColumns(
        {
            cube_col: expr(f"floor({axis_col} / {cube_size}D)")
            for cube_col, axis_col in zip(_CUBE_COLUMNS, axis_cols)
        }
    )


def _build_probes(left: DataFrame, radius_m: float, cube_size: float) -> DataFrame:
    """Explode each location into one row per cube that its search radius may overlap."""
    return _explode_cubes_in_radius(
        left.withColumns(dict(zip(_POINT_COLUMNS, to_cartesian()))),
        _POINT_COLUMNS,
        radius_m,
        cube_size,
    )


def _explode_cubes_in_radius(
    points: DataFrame, axis_cols: Sequence[str], radius_m: float, cube_size: float
) -> DataFrame:
    probes = points.withColumn("_reach", lit(radius_m + _TOLERANCE_M))
    for cube_col, axis_col in zip(_CUBE_COLUMNS, axis_cols):
        low, high = (
            f"floor(({axis_col} {sign} _reach) / {cube_size}D)" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {cube_col}"
        )
    return probes


def _norm_sql(components: Sequence[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


def _chord_distance() -> Column:
    return expr(
        _norm_sql(
            [
                f"{left_col} - {right_col}"
                for left_col, right_col in zip(_POINT_COLUMNS, _OTHER_POINT_COLUMNS)
            ]
        )
    )


def _pairs(
    probes: DataFrame, points: DataFrame, radius_m: float, by: Sequence[str]
) -> DataFrame:
    chord = _chord_distance()
    return (
        many_to_many_join(probes, points, [*by, *_CUBE_COLUMNS])
        .filter(chord <= col("_reach"))
        .withColumn("distance_m", chord_to_arc_distance(chord))
        .filter(col("distance_m") <= radius_m)
        .drop(*_CUBE_COLUMNS, *_POINT_COLUMNS, *_OTHER_POINT_COLUMNS, "_reach")
    )


def _descend(
    probes: DataFrame, points: DataFrame, cube_size: float, k: int, by: Sequence[str]
) -> DataFrame:
    """Reassign probes from dense cubes to the sub-cubes that may contain their nearest neighbours.

    Sub-cube bounding boxes are ordered by the distance to their farthest corner. The distance at
    which they cumulatively contain ``k`` points bounds the search, and boxes entirely beyond that
    bound are pruned.
    """
    subcube_cols = [f"_inner{axis}" for axis in _AXES]
    bounding_boxes = points.groupBy(
        *by,
        *_CUBE_COLUMNS,
        *(expr(f"floor(_other{n} / {cube_size}D) AS _inner{n}") for n in _AXES),
    ).agg(
        expr("count(*) AS _held"),
        *(expr(f"min(_other{axis}) AS _low{axis}") for axis in _AXES),
        *(expr(f"max(_other{axis}) AS _high{axis}") for axis in _AXES),
    )
    min_distance = _norm_sql(
        [f"greatest(_low{n} - _point{n}, _point{n} - _high{n}, 0D)" for n in _AXES]
    )
    max_distance = _norm_sql(
        [f"greatest(_point{n} - _low{n}, _high{n} - _point{n})" for n in _AXES]
    )
    location_window = Window.partitionBy(*by, *COORDINATE_COLUMNS)
    has_k_points = F.sum("_held").over(location_window.orderBy("_far")) >= k
    return (
        skew_join(probes, bounding_boxes, [*by, *_CUBE_COLUMNS])
        .withColumns({"_near": expr(min_distance), "_far": expr(max_distance)})
        .filter("_near <= _reach")
        .withColumn("_bound", when(has_k_points, col("_far") + _TOLERANCE_M))
        .withColumn("_reach", least("_reach", F.min("_bound").over(location_window)))
        .filter("_near <= _reach")
        .withColumns(
            {cube_col: col(name) for cube_col, name in zip(_CUBE_COLUMNS, subcube_cols)}
        )
        .select(*probes.columns)
    )
