"""Sample raster collections by location and day.

A lookup is a row with a location (``x``, ``y``) and a ``day``. It matches the pixels in its grid
cell that fall within the collection's period starting on that day, or at any time if the
collection is static. To turn this range join into an equi-join, time is bucketed into blocks of a
few periods: a pixel belongs to one block, and a lookup overlaps at most two.

All collections share a single join. Their pixels are unioned into one DataFrame, where ``grid`` is
the collection index and ``band_0``, ``band_1``, ... hold its bands in order. Most imagery is far
from any station, so the scan is limited to the lookups' date range and a few bounding boxes, then
filtered to the cells that the lookups reference.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from aerocohort.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    cell_degrees,
    point_to_cell,
)
from aerocohort.functions.instants import (
    DAY_MILLIS,
    day_of_epoch_millis,
    from_epoch_millis,
)
from aerocohort.operators.extents import Extent
from aerocohort.operators.joins import (
    LookupTable,
    skew_join,
    many_to_many_join,
    prefilter_by_keys,
)
from aerocohort.operators.pixels import (
    extract_primary_band,
    filter_complete_pixels,
    to_gridded_pixels,
    parse_located_pixels,
)
from aerocohort.operators.proximity import join_neighbour_cells
from aerocohort.settings import Collection
from aerocohort.sources.inputs import Imagery
from aerocohort.sources.workspace import materialise

# Longer blocks replicate fewer lookups, but compare each lookup with more non-matching days.
PERIODS_PER_BLOCK = 4

_GRID_CELL_KEY = (*CELL_COLUMNS, "grid")
_BLOCK_KEY = (*_GRID_CELL_KEY, "block")
_IN_PERIOD = "period IS NULL OR datediff(pixel_day, day) BETWEEN 0 AND period - 1"


def build_weighted_lookups(df: DataFrame) -> DataFrame:
    """Build one lookup per location and day, with the source row count as ``weight``."""
    return df.groupBy(*COORDINATE_COLUMNS, "day").agg(F.count("*").alias("weight"))


def match_pixel_days(
    lookups: DataFrame, imagery: Imagery, before: str | None = None
) -> DataFrame:
    """Join materialised lookups to the pixel totals of each matching cell and day.

    Every lookup also gets one row with a null ``grid``. Pixels are pre-aggregated per cell and
    day, so the period lengths bound a lookup's matches regardless of how many pixels share its
    cell. The totals are ``sum_<n>`` and ``count_<n>`` for each band, and the ``latest_time`` with
    a non-null primary band. ``before`` names a lookup date column used as an exclusive upper bound
    on the pixel date.
    """
    # Collapse a static collection's days unless the date cutoff needs them.
    day_expr = "pixel_day" if before else "nvl2(period, pixel_day, NULL) AS pixel_day"
    slots = range(_max_band_count(imagery))
    totals = (
        prefilter_pixels(lookups, imagery)
        .groupBy(*_BLOCK_KEY, F.expr(day_expr))
        .agg(
            *(F.expr(f"sum(band_{slot}) AS sum_{slot}") for slot in slots),
            *(F.expr(f"count(band_{slot}) AS count_{slot}") for slot in slots),
            F.expr("max(nvl2(band_0, time, NULL)) AS latest_time"),
        )
    )
    matches = skew_join(_build_probes(lookups, imagery), totals, _BLOCK_KEY).filter(
        _IN_PERIOD
    )
    if before:
        matches = matches.filter(f"pixel_day < {before}")
    return matches.unionByName(lookups, allowMissingColumns=True)


def band_means(
    collections: Iterable[Collection], weight_expr: str = "1"
) -> list[Column]:
    """Build weighted ``<band>_mean`` aggregates over :func:`match_pixel_days` output."""
    means = []
    for band, grid, slot in _band_slots(collections):
        grid_weight = f"IF(grid = {grid}, double({weight_expr}), NULL)"
        total = f"sum({grid_weight} * sum_{slot})"
        count = f"sum({grid_weight} * count_{slot})"
        means.append(F.expr(f"try_divide({total}, {count}) AS `{band}_mean`"))
    return means


def band_aggregates(collections: Iterable[Collection]) -> list[Column]:
    """Build ``<band>_sum`` and ``<band>_count`` aggregates over :func:`match_pixel_days` output."""
    return [
        F.expr(f"sum(IF(grid = {grid}, {stat}_{slot}, NULL)) AS `{band}_{stat}`")
        for band, grid, slot in _band_slots(collections)
        for stat in ("sum", "count")
    ]


def filter_to_imagery_period(lookups: DataFrame, imagery: Imagery) -> DataFrame:
    """Keep lookups whose day could match imagery, based on each collection's time range."""
    time_bounds = (
        pixels.selectExpr(
            f"int({collection.period_days or 'NULL'})", "min(time)", "max(time)"
        )
        for collection, pixels in imagery.items()
    )
    in_range = lit(False)
    for period, min_time, max_time in reduce(DataFrame.union, time_bounds).collect():
        if min_time is not None and not period:
            return lookups
        if min_time is not None:
            day_range = min_time // DAY_MILLIS - period + 1, max_time // DAY_MILLIS
            in_range |= unix_date("day").between(*day_range)
    return lookups.filter(in_range)


def with_band_means(lookups: DataFrame, imagery: Imagery) -> DataFrame:
    """Add each ``<band>_mean`` to distinct lookups, or null if no matching pixel has a value."""
    # A lookup's few matches are in different partitions, so map-side aggregation would not help.
    matches = match_pixel_days(materialise(lookups), imagery).repartition(
        *COORDINATE_COLUMNS, "day"
    )
    return matches.groupBy(*lookups.columns).agg(*band_means(imagery))


def sample_pixels(lookups: DataFrame, imagery: Imagery) -> DataFrame:
    """Return one row per materialised lookup and matching pixel.

    Bands that belong to other collections are null.
    """
    # A unique ID distinguishes duplicate pixels, so those in a hot cell are spread across tasks.
    row_id = monotonically_increasing_id()
    pixels = materialise(
        prefilter_pixels(lookups, imagery).withColumn("_number", row_id)
    )
    return (
        many_to_many_join(
            _build_probes(lookups, imagery), pixels.drop("period"), _BLOCK_KEY
        )
        .filter(_IN_PERIOD)
        .select(
            *lookups.columns,
            _collection_name(imagery),
            "longitude",
            "latitude",
            from_epoch_millis(col("time")).alias("datetime"),
            *(
                F.expr(f"IF(grid = {grid}, band_{slot}, NULL) AS `{band}`")
                for band, grid, slot in _band_slots(imagery)
            ),
        )
    )


def compute_daily_series(locations: DataFrame, imagery: Imagery, by: str) -> DataFrame:
    """Aggregate each ``band`` per ``day`` over the cells of each group of materialised locations.

    A pixel counts once per group, even if several of the group's locations share its cell. Returns
    the number of ``samples``, the number of distinct ``cells`` and the ``mean_value``.
    """
    cell_lookup = LookupTable.store(
        _explode_grids(locations, imagery).select(by, *_GRID_CELL_KEY).distinct()
    )
    layers = (
        to_gridded_pixels(pixels, collection)
        .unpivot([*CELL_COLUMNS, "day"], list(collection.bands), "band", "value")
        .withColumn("grid", lit(grid))
        for grid, (collection, pixels) in enumerate(imagery.items())
    )
    return (
        cell_lookup.attach(reduce(DataFrame.union, layers), _GRID_CELL_KEY, "inner")
        .filter("value IS NOT NULL")
        .groupBy(by, "band", "day")
        .agg(
            F.expr("count(*) AS samples"),
            count_distinct(*CELL_COLUMNS).alias("cells"),
            F.expr("avg(value) AS mean_value"),
        )
    )


def compute_coverage(lookups: DataFrame, imagery: Imagery) -> DataFrame:
    """Sum the ``weight`` of materialised lookups per ``collection``, ``day`` and ``outcome``.

    A lookup is ``covered`` if a pixel matches it, ``other_time`` if its cell has pixels only at
    other times, and ``no_pixel`` if its cell has none. Lookups and pixels are first aggregated to
    one row per cell and day, so the number of days bounds the size of each window partition.
    """
    lookup_days = _explode_grids(lookups, imagery).select(
        *_GRID_CELL_KEY, "period", "day", "weight"
    )
    pixel_days = prefilter_pixels(lookups, imagery, any_time=True).selectExpr(
        *_GRID_CELL_KEY, "period", "pixel_day AS day", "pixel_day AS imaged_on"
    )
    cell_window = Window.partitionBy(*_GRID_CELL_KEY)
    outcome_expr = f"""CASE WHEN first_image IS NULL THEN 'no_pixel'
                       WHEN {_IN_PERIOD} THEN 'covered' ELSE 'other_time' END AS outcome"""
    return (
        lookup_days.unionByName(pixel_days, allowMissingColumns=True)
        .groupBy(*_GRID_CELL_KEY, "period", "day")
        .agg(F.sum("weight").alias("weight"), F.min("imaged_on").alias("imaged_on"))
        .withColumn(
            "pixel_day", F.min("imaged_on").over(cell_window.orderBy(desc("day")))
        )
        .withColumn("first_image", F.min("imaged_on").over(cell_window))
        .filter("weight IS NOT NULL")
        .groupBy(_collection_name(imagery), "day", F.expr(outcome_expr))
        .agg(F.sum("weight").alias("weight"))
    )


def get_sampled_date_ranges(
    lookups: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return the contiguous date ranges sampled by distinct lookups, per collection and cell.

    Each range has a ``first_day`` and ``last_day`` (null for a static collection) and
    ``place_days``, the number of lookups it covers.
    """
    day_window = Window.partitionBy(*_GRID_CELL_KEY).orderBy("day")
    after_gap = datediff("day", lag("day").over(day_window)) > col("period")
    return (
        _explode_grids(lookups, collections)
        .groupBy(*_GRID_CELL_KEY, "period", "day")
        .count()
        .withColumn("after_gap", after_gap)
        .withColumn("span", count_if("after_gap").over(day_window))
        .groupBy(*_GRID_CELL_KEY, "span")
        .agg(
            F.expr("min(nvl2(period, day, NULL)) AS first_day"),
            F.expr("max(date_add(day, period - 1)) AS last_day"),
            F.expr("sum(count) AS place_days"),
        )
        .select(
            _collection_name(collections),
            *CELL_COLUMNS,
            "first_day",
            "last_day",
            "place_days",
        )
    )


def with_nearest_clear_cell(
    lookups: DataFrame, pixels: DataFrame, collection: Collection, radius_cells: int
) -> DataFrame:
    """Add ``clear``: the nearest cell within ``radius_cells`` with a value that day, or null.

    The column is a struct of ``squared_offset``, ``cell_x``, ``cell_y`` and the cell's mean
    primary band ``value``. Ties are broken by these fields in ascending order.
    """
    join_keys = [*CELL_COLUMNS, "day"]
    lookups = materialise(lookups).withColumns(point_to_cell(collection.resolution_m))
    clear_cells = (
        extract_primary_band(pixels, collection)
        .groupBy(*join_keys)
        .agg(avg("value").alias("value"))
    )
    squared_offset = " + ".join(
        f"(other_{name} - {name}) * (other_{name} - {name})" for name in CELL_COLUMNS
    )
    nearest_expr = f"""min(struct(int({squared_offset}) AS squared_offset,
                            other_cell_x AS cell_x, other_cell_y AS cell_y, value))"""
    nearest_cells = (
        join_neighbour_cells(
            lookups.select(*join_keys).distinct(), clear_cells, radius_cells, by=["day"]
        )
        .groupBy(*join_keys)
        .agg(F.expr(nearest_expr).alias("clear"))
    )
    return skew_join(lookups, nearest_cells, join_keys, "left").drop(*CELL_COLUMNS)


def prefilter_pixels(
    lookups: DataFrame, imagery: Imagery, any_time: bool = False
) -> DataFrame:
    """Return the valid pixels that may match materialised lookups, with their time blocks.

    The result can include some false positives.
    """
    extent = Extent.of(lookups)
    slot_cols = [f"band_{slot}" for slot in range(_max_band_count(imagery))]
    layers = []
    for grid, (collection, pixels) in enumerate(imagery.items()):
        band_exprs = dict.fromkeys(slot_cols, "string(NULL)")
        band_exprs |= {
            slot_col: f"`{band}`" for slot_col, band in zip(slot_cols, collection.bands)
        }
        # Literal bounds are pushed down to the scan, which skips files and row groups outside them.
        pixels = pixels.filter(
            extent.holds_pixel(2 * cell_degrees(collection.resolution_m))
        )
        if collection.period_days and not any_time:
            end_millis = (extent.last_day + collection.period_days) * DAY_MILLIS
            pixels = pixels.filter(
                col("time").between(extent.first_day * DAY_MILLIS, end_millis - 1)
            )
        layers.append(
            filter_complete_pixels(pixels, collection.bands).selectExpr(
                *_grid_constants(grid, collection),
                "longitude",
                "latitude",
                "time",
                *(f"{expr} AS {slot_col}" for slot_col, expr in band_exprs.items()),
            )
        )
    combined_pixels = (
        parse_located_pixels(reduce(DataFrame.union, layers), slot_cols)
        .withColumn("pixel_day", day_of_epoch_millis(col("time")))
        .selectExpr(
            *_cell_sql("longitude", "latitude"),
            f"{_block_sql('unix_date(pixel_day)')} AS block",
            "* EXCEPT (side)",
        )
    )
    return prefilter_by_keys(
        combined_pixels,
        _explode_grids(lookups, imagery),
        _GRID_CELL_KEY,
        axes=CELL_COLUMNS,
    )


def _explode_grids(lookups: DataFrame, collections: Iterable[Collection]) -> DataFrame:
    """Explode each lookup into one row per collection, with its cell in that collection's grid."""
    grid_structs = (
        f"struct({', '.join(_grid_constants(*grid))})"
        for grid in enumerate(collections)
    )
    exploded = lookups.selectExpr("*", f"inline(array({', '.join(grid_structs)}))")
    return exploded.selectExpr("*", *_cell_sql(*COORDINATE_COLUMNS))


def _build_probes(lookups: DataFrame, collections: Iterable[Collection]) -> DataFrame:
    """Explode each lookup into one row per collection and overlapping time block."""
    first_block = _block_sql("unix_date(day)")
    last_block = _block_sql("unix_date(day) + period - 1")
    block_expr = f"explode(sequence({first_block}, {last_block})) AS block"
    return _explode_grids(lookups, collections).selectExpr(
        "* EXCEPT (side)", block_expr
    )


def _grid_constants(grid: int, collection: Collection) -> list[str]:
    return [
        f"{grid} AS grid",
        f"{cell_degrees(collection.resolution_m)!r}D AS side",
        f"int({collection.period_days or 'NULL'}) AS period",
    ]


def _cell_sql(x: str, y: str) -> list[str]:
    return [f"floor({x} / side) AS cell_x", f"floor({y} / side) AS cell_y"]


def _block_sql(epoch_day: str) -> str:
    return f"nvl(floor(({epoch_day}) / ({PERIODS_PER_BLOCK} * period)), 0)"


def _collection_name(collections: Iterable[Collection]) -> Column:
    return get(lit([collection.name for collection in collections]), "grid").alias(
        "collection"
    )


def _max_band_count(collections: Iterable[Collection]) -> int:
    return max(len(collection.bands) for collection in collections)


def _band_slots(collections: Iterable[Collection]) -> Iterator[tuple[str, int, int]]:
    """Yield each band's name, collection index and position within that collection."""
    for grid, collection in enumerate(collections):
        for slot, band in enumerate(collection.bands):
            yield band, grid, slot
