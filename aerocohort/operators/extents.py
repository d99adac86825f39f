"""Bounding boxes around sparse lookups, used for predicate pushdown on raw pixel scans.

Imagery is delivered scene by scene, so each file or row group covers a small area. Parquet skips
those that intersect no box, including the ones between distant locations.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aerocohort.functions.geo import COORDINATE_COLUMNS, is_finite_point

# Maximum number of bounding boxes that each pixel is tested against.
MAX_BOXES = 16

# Tile width in degrees. Locations are pre-aggregated by tile, so under 1,400 rows are collected.
_TILE_DEGREES = 10


class BoundingBox(NamedTuple):
    """Inclusive longitude and latitude bounds."""

    west: float
    south: float
    east: float
    north: float

    def joined(self, other: Self) -> Self:
        """Return the smallest bounding box that contains both boxes."""
        return self._make(
            [*map(min, self[:2], other[:2]), *map(max, self[2:], other[2:])]
        )

    def area(self) -> float:
        """Estimate the number of one-square-degree scenes that the box intersects."""
        return (min(self.east - self.west, 360) + 1) * (
            min(self.north - self.south, 180) + 1
        )


class Extent(NamedTuple):
    """The spatial and temporal bounds of a set of lookups. Dates are days since the Unix epoch."""

    boxes: list[BoundingBox]
    first_day: int
    last_day: int

    @classmethod
    def of(cls, lookups: DataFrame) -> Self:
        """Compute the extent of materialised lookups in a single scan."""
        tile_keys = (
            expr(f"floor(greatest(least({c}, 180), -180) / {_TILE_DEGREES})")
            for c in COORDINATE_COLUMNS
        )
        bounds_sql = "array(min(x), min(y), max(x), max(y)) AS corners"
        day_range_sql = (
            "array_compact(array(unix_date(min(day)), unix_date(max(day)))) AS ends"
        )
        by_tile = lookups.filter(is_finite_point()).groupBy(*tile_keys)
        tiles = by_tile.agg(expr(bounds_sql), expr(day_range_sql)).collect()
        days = [day for tile in tiles for day in tile.ends] or [0]
        return cls(
            merge_boxes([BoundingBox(*tile.corners) for tile in tiles]),
            min(days),
            max(days),
        )

    def holds_pixel(self, margin: float) -> Column:
        """Return a predicate matching pixels within ``margin`` degrees of any bounding box."""
        predicates = (
            f"longitude >= {west - margin!r}D AND longitude <= {east + margin!r}D AND "
            f"latitude >= {south - margin!r}D AND latitude <= {north + margin!r}D"
            for west, south, east, north in self.boxes
        )
        return expr(" OR ".join(predicates) or "false")


def merge_boxes(
    boxes: list[BoundingBox], max_boxes: int = MAX_BOXES
) -> list[BoundingBox]:
    """Merge boxes into at most ``max_boxes`` enclosing boxes, splitting greedily to reduce area."""
    groups = [sorted(boxes)] if boxes else []
    while len(groups) < min(max_boxes, len(boxes)):
        *_, left, right, parent = max(
            (*split, group) for group in groups for split in _find_best_splits(group)
        )
        groups.remove(parent)
        groups += [left, right]
    return sorted(reduce(BoundingBox.joined, group) for group in groups)


def _find_best_splits(
    group: list[BoundingBox],
) -> Iterator[tuple[float, list[BoundingBox], list[BoundingBox]]]:
    """Yield the area reduction and the two subgroups for the best split along each axis."""
    for boxes in (sorted(group), sorted(group, key=lambda box: box.south)):
        prefix, suffix = (
            list(accumulate(seq, BoundingBox.joined)) for seq in (boxes, boxes[::-1])
        )
        areas = {
            i: prefix[i - 1].area() + suffix[-i - 1].area()
            for i in range(1, len(boxes))
        }
        if split_index := min(areas, key=areas.get, default=None):
            yield prefix[-1].area() - areas[split_index], boxes[:split_index], boxes[
                split_index:
            ]
