"""Fill gaps caused by cloud cover in a daily raster."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aerocohort.functions.geo import CELL_COLUMNS
from aerocohort.kernels.holes import TILE_KEY, fill_tiles
from aerocohort.sources.workspace import materialise

# A task holds one batch and one single-day tile in memory: at most (512 + 2 * 16)^2 cells.
TILE_CELLS = 512
RINGS_PER_PASS = 16


def fill_gaps(
    grid: DataFrame, tile_cells: int = TILE_CELLS, rings: int = RINGS_PER_PASS
) -> DataFrame:
    """Impute null cell values ring by ring, using the mean ``value`` of non-null neighbours.

    The grid has one row per cell and ``day``. The added ``ring`` column is 0 for observed cells, k
    for cells filled from ring k - 1, and null for gaps unreachable from any observed cell.

    Values propagate one cell per ring, so a tile with a halo of ``rings`` cells can fill that many
    rings locally after a single shuffle. Wider gaps need additional passes, which process only the
    unfilled cells and the most recent ring.
    """
    results, depth = [], 0
    while True:
        pass_df = materialise(_run_fill_pass(grid, tile_cells, rings))
        resolved_df = pass_df.filter("ring > 0" if depth else "ring >= 0")
        results.append(resolved_df.withColumn("ring", col("ring") + depth))
        if pass_df.filter(f"ring = {rings}").isEmpty():
            return reduce(DataFrame.union, results, pass_df.filter("ring IS NULL"))
        grid = pass_df.filter(f"ring = {rings} OR ring IS NULL").drop("ring")
        depth += rings


def _run_fill_pass(grid: DataFrame, tile_cells: int, rings: int) -> DataFrame:
    """Replicate cells into neighbouring tiles' halos, fill each tile, then drop the halos."""
    for axis, index_column in (("x", "column"), ("y", "row")):
        offset = f"pmod(cell_{axis}, {tile_cells})"
        low, high = (
            f"floor(({offset} {sign} {rings}) / {tile_cells})" for sign in "-+"
        )
        grid = grid.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS step"
        ).selectExpr(
            "* EXCEPT (step)",
            f"floor(cell_{axis} / {tile_cells}) + step AS tile_{axis}",
            f"{offset} - step * {tile_cells} + {rings} AS `{index_column}`",
        )
    tiles = grid.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    schema = tiles.drop("value").schema.add("value", "double").add("ring", "integer")
    interior_bounds = (rings, rings + tile_cells - 1)
    return (
        tiles.mapInArrow(lambda batches: fill_tiles(batches, rings), schema)
        .filter(
            col("column").between(*interior_bounds)
            & col("row").between(*interior_bounds)
        )
        .select(*CELL_COLUMNS, "day", "value", "ring")
    )
