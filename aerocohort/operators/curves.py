"""Z-order indexing of raster grid cells, and range coverings for sparse locations.

Nearby cells usually get nearby curve indexes. The high-order bits of an index identify a square
*region*. When pixels are partitioned by region and sorted by curve index, predicates on those two
columns enable data skipping, even if the queried locations are far apart.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, shiftright

from aerocohort.functions.geo import COORDINATE_COLUMNS, cell_degrees

# Minimum region width in degrees, which gives at most about 1,000 regions worldwide.
REGION_DEGREES = 8

# Maximum number of curve ranges excluded from a covering, which bounds the predicate size.
MAX_GAPS = 64

# Gaps are detected between 2^16 equal bins per region, which bounds the rows per task.
_PART_BITS = 16

# The shifts and masks that move bit n of a 32-bit number to bit 2n.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)
_CURVE_END = 2**62


class CurveCovering(NamedTuple):
    """Regions and inclusive curve index ranges that cover a set of cells."""

    regions: list[int]
    ranges: list[tuple[int, int]]

    def holds_region(self) -> Column:
        """Return a predicate on ``region`` for partition pruning."""
        return col("region").isin(self.regions)

    def holds_curve(self) -> Column:
        """Return a predicate on ``curve`` for skipping Parquet row groups and pages."""
        predicates = [
            f"curve >= {low}L AND curve <= {high}L" for low, high in self.ranges
        ]
        return expr(" OR ".join(predicates) or "false")


def with_curve_index(
    df: DataFrame, resolution_m: float, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add the ``curve`` index and ``region`` of each location's grid cell.

    Cells outside the valid coordinate range are clamped to the nearest boundary cell.
    """
    cell_size, axes = cell_degrees(resolution_m), {}
    for axis, name, limit in (("_across", x, 180), ("_up", y, 90)):
        bound = math.ceil(limit / cell_size)
        axes[axis] = (
            f"greatest(least(floor(`{name}` / {cell_size!r}D), {bound}), -{bound}) + {bound}"
        )
    df = df.withColumns({axis: expr(index_sql) for axis, index_sql in axes.items()})
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        df = df.withColumns(
            {a: expr(f"({a} | ({a} << {shift})) & {mask}L") for a in axes}
        )
    return (
        df.withColumn("curve", expr("_across | (_up << 1)"))
        .withColumn("region", expr(f"int(curve >> {_region_bits(resolution_m)})"))
        .drop(*axes)
    )


def compute_coverings(
    locations: DataFrame, resolutions_m: Sequence[float]
) -> list[CurveCovering]:
    """Compute a covering of the materialised locations' grid cells at each resolution.

    A covering consists of the locations' regions, excluding the largest empty curve ranges.
    """
    bins = reduce(
        DataFrame.union, (_parts(locations, *grid) for grid in enumerate(resolutions_m))
    )
    region_window = Window.partitionBy("grid", "region").orderBy("low")
    gap_before = "struct(nvl(previous + 1, region_start) AS first, low - 1 AS last)"
    gap_after = (
        "struct(high + 1 AS first, IF(next IS NULL, region_end - 1, high) AS last)"
    )
    gaps = (
        bins.withColumn("previous", lag("high").over(region_window))
        .withColumn("next", lead("low").over(region_window))
        .selectExpr("grid", "region", f"inline(array({gap_before}, {gap_after}))")
    )
    top_gaps_sql = (
        "slice(sort_array(collect_list(array(first - last, first, last))), 1, {})"
    )
    top_gaps = gaps.groupBy("grid", "region").agg(expr(top_gaps_sql.format(MAX_GAPS)))
    gaps_by_grid = defaultdict(dict)
    for grid, region, region_gaps in top_gaps.collect():
        gaps_by_grid[grid][region] = region_gaps
    return [
        _build_covering(gaps_by_grid[grid], _region_bits(size))
        for grid, size in enumerate(resolutions_m)
    ]


def _parts(locations: DataFrame, grid: int, resolution_m: float) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) curve index per bin of each region."""
    bits = _region_bits(resolution_m)
    return (
        with_curve_index(locations.select(*COORDINATE_COLUMNS), resolution_m)
        .groupBy("region", shiftright("curve", max(bits - _PART_BITS, 0)))
        .agg(F.min("curve").alias("low"), F.max("curve").alias("high"))
        .selectExpr(
            f"{grid} AS grid",
            "region",
            f"bigint(region) << {bits} AS region_start",
            f"bigint(region + 1) << {bits} AS region_end",
            "low",
            "high",
        )
    )


def _build_covering(
    gaps_by_region: dict[int, list[list[int]]], bits: int
) -> CurveCovering:
    top_gaps = sorted(gap for gaps in gaps_by_region.values() for gap in gaps)[
        :MAX_GAPS
    ]
    gaps = sorted((first, last) for _, first, last in top_gaps if first <= last)
    lows = [0, *(last + 1 for _, last in gaps)]
    highs = [*(first - 1 for first, _ in gaps), _CURVE_END]
    regions = sorted(gaps_by_region)
    ranges = [
        (low, high)
        for low, high in zip(lows, highs)
        if low <= high
        and any(low >> bits <= region <= high >> bits for region in regions)
    ]
    return CurveCovering(regions, ranges)


def _region_bits(resolution_m: float) -> int:
    """Return the number of low-order curve index bits that identify a cell within its region."""
    return 2 * max(math.ceil(math.log2(REGION_DEGREES / cell_degrees(resolution_m))), 0)
