"""Greedy selection of new monitor sites to maximise population coverage."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from aerocohort.functions.geo import CELL_COLUMNS
from aerocohort.operators.proximity import join_neighbour_cells
from aerocohort.sources.workspace import materialise, create_small_df

Cell = tuple[int, int]


def choose_sites(
    cells: DataFrame, monitored_cells: DataFrame, max_sites: int, radius_cells: int
) -> DataFrame:
    """Greedily select up to ``max_sites`` cells, each covering the most uncovered ``people``.

    A monitor covers the cells within ``radius_cells`` along both axes, and ``monitored_cells``
    already have one. Ties are broken by lowest ``cell_x``, then ``cell_y``.

    All cells are ranked in one pass. Each selection lowers the marginal gain of at most
    ``(4 * radius_cells + 1) ** 2`` cells, so a shortlist of that many cells per site always retains
    an unaffected cell that outranks every excluded one. Selecting from the shortlist alone
    therefore gives exactly the same result as a greedy search over all cells.
    """
    cells = materialise(
        cells.join(
            _get_covered_cells(monitored_cells, radius_cells),
            list(CELL_COLUMNS),
            "left",
        )
    )
    uncovered = cells.filter("people > 0 AND covered IS NULL").drop("covered")
    shortlist = (
        join_neighbour_cells(cells.select(*CELL_COLUMNS), uncovered, radius_cells)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("people").alias("gain"))
        .orderBy(desc("gain"), *CELL_COLUMNS)
        .limit(max_sites * (4 * radius_cells + 1) ** 2)
    )
    coverage_by_site: dict[Cell, dict[Cell, int]] = defaultdict(dict)
    for row in join_neighbour_cells(shortlist, uncovered, radius_cells).collect():
        coverage_by_site[row.cell_x, row.cell_y][
            row.other_cell_x, row.other_cell_y
        ] = row.people
    return create_small_df(
        cells.sparkSession,
        _select_greedily(coverage_by_site, max_sites),
        "pick int, cell_x bigint, cell_y bigint, people_added bigint",
    )


def _get_covered_cells(monitored_cells: DataFrame, radius_cells: int) -> DataFrame:
    for name in CELL_COLUMNS:
        neighbours_expr = f"explode(sequence(try_subtract({name}, {radius_cells}), try_add({name}, {radius_cells})))"
        monitored_cells = monitored_cells.withColumn(name, expr(neighbours_expr))
    return monitored_cells.distinct().withColumn("covered", lit(True))


def _select_greedily(
    coverage_by_site: dict[Cell, dict[Cell, int]], max_sites: int
) -> list[tuple[int, ...]]:
    covered: set[Cell] = set()

    def marginal_gain(site: Cell) -> int:
        return sum(
            population
            for cell, population in coverage_by_site[site].items()
            if cell not in covered
        )

    selected_sites = []
    for rank in range(1, max_sites + 1):
        best_site = max(sorted(coverage_by_site), key=marginal_gain, default=None)
        if best_site is None or not marginal_gain(best_site):
            break
        selected_sites.append((rank, *best_site, marginal_gain(best_site)))
        covered.update(coverage_by_site[best_site])
    return selected_sites
