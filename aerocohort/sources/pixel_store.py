"""Imagery storage optimised for lookups by location and date range.

Each collection is a Parquet table partitioned by region and year and sorted along a Z-order curve
(see ``operators.curves``). Requests become simple predicates on those columns, so Spark prunes
partitions and Parquet skips the row groups and pages between the requested locations.

The store syncs incrementally from the raw tables. New scenes are appended to the affected
partitions, and partitions with many small files are compacted without reading any others. Each
pixel records its ingestion batch number in ``delivery``, which enables incremental reads.
"""

import json
import logging
import math
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    unix_millis,
)

from aerocohort.concurrency import parallel_map
from aerocohort.functions.geo import COORDINATE_COLUMNS, cell_degrees, is_finite_point
from aerocohort.functions.instants import day_of_epoch_millis, start_of_day
from aerocohort.operators.curves import (
    CurveCovering,
    compute_coverings,
    with_curve_index,
)
from aerocohort.operators.pixels import filter_complete_pixels
from aerocohort.settings import Collection
from aerocohort.sources.files import list_files
from aerocohort.sources.inputs import Imagery, Inputs, SchemaError
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, temporary_tables

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ["region", "year"]

# Pixels dated outside this range go to the partition of the nearest bound.
_YEAR_BOUNDS = (1970, 2100)

# Maximum number of small files a partition may hold before it is compacted.
MAX_FILES = 8

# Target size of compacted files. Partitions averaging at least a quarter of this are skipped.
_TARGET_FILE_BYTES = 128 * 2**20


class Margin(NamedTuple):
    """The temporal (``days``) and spatial (``cells``) buffer around a job's lookups.

    ``days=None`` means an unbounded time range.
    """

    days: int | None = 0
    cells: int = 0


ANY_TIME = Margin(days=None)


class CollectionVersion(NamedTuple):
    """The version of a collection's last full write and its latest delivery number since then."""

    version: str | None
    delivery: int


class ExtractSpec(NamedTuple):
    """The subset of a collection to read. If ``days`` is None, no time filter applies.

    ``regions_by_year`` restricts each region to the years in which it is requested, and
    ``deliveries`` restricts pixels to an inclusive range of delivery numbers.
    """

    cover: CurveCovering
    days: tuple[date, date] | None
    regions_by_year: Mapping[int, Sequence[int]] | None = None
    deliveries: tuple[int, int] | None = None

    def holds_folder(self) -> Column:
        """Build a predicate on the partition columns only."""
        if not self.days:
            return self.cover.holds_region()
        if self.regions_by_year is not None:
            return _partition_predicate(self.regions_by_year)
        first_day = lit(self.days[0])
        last_day = lit(self.days[1]) - 1
        return self.cover.holds_region() & col("year").between(
            _clamped_year(first_day), _clamped_year(last_day)
        )

    def holds_pixel(self) -> Column:
        """Build the full row predicate. It may also match pixels between requested locations."""
        predicate = self.holds_folder() & self.cover.holds_curve()
        if self.deliveries:
            predicate &= col("delivery").between(*self.deliveries)
        if not self.days:
            return predicate
        start_ms, end_ms = (unix_millis(start_of_day(day)) for day in self.days)
        return predicate & (col("time") >= start_ms) & (col("time") < end_ms)


class PixelStore:
    """Stores each collection's valid pixels under one directory, with band values unchanged."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def write(self, imagery: Imagery) -> None:
        """Overwrite the given collections in full, without deduplicating pixels."""

        def write_collection(collection: Collection) -> None:
            pixels = _to_store_layout(imagery[collection], collection)
            self._table(collection).replace(pixels, _cell_size(collection))

        parallel_map(self.spark, write_collection, imagery)

    def follow(
        self, inputs: Inputs, collections: Sequence[Collection]
    ) -> dict[Collection, int]:
        """Sync the store with the raw tables and return the number of files read per collection.

        If files were only added, just those are read and appended. If a file was modified or
        deleted, or the bands or resolution changed, the collection is fully reloaded. Pixels and
        their source file manifest are committed together, so an interruption never loses or
        duplicates a scene. Catalog tables may not be file-based and are always fully reloaded.
        """
        file_counts = parallel_map(
            self.spark, lambda collection: self._follow(inputs, collection), collections
        )
        return dict(zip(collections, file_counts))

    def compact(
        self, collections: Sequence[Collection], max_files: int = MAX_FILES
    ) -> dict[Collection, int]:
        """Compact partitions with over ``max_files`` small files and return the partition counts.

        Each delivery's file spans its partition's entire Z-order range, so a request has to open
        all of them. Compaction changes neither the pixels nor the :meth:`version`.
        """
        partition_counts = parallel_map(
            self.spark,
            lambda collection: self._compact(collection, max_files),
            collections,
        )
        return dict(zip(collections, partition_counts))

    def edition(self, collection: Collection) -> CollectionVersion:
        """Return a collection's current version and delivery number. A full write is delivery 0."""
        version = self._table(collection).version()
        sync_state = self._followed(collection)
        return CollectionVersion(version, sync_state["delivery"] if sync_state else 0)

    def version(self, collections: Iterable[Collection]) -> str:
        """Return a version string that changes whenever these collections' stored pixels change."""
        return repr([self.edition(collection) for collection in collections])

    def request(
        self,
        locations: DataFrame,
        date_ranges: Mapping[Collection, tuple[date, date] | None],
    ) -> dict[Collection, ExtractSpec]:
        """Build each collection's extract spec from materialised locations and a date range.

        Date ranges exclude the end date and are ignored for static collections.
        """
        coverings = compute_coverings(
            locations, [collection.resolution_m for collection in date_ranges]
        )
        return {
            collection: ExtractSpec(
                covering, date_ranges[collection] if collection.period_days else None
            )
            for collection, covering in zip(date_ranges, coverings)
        }

    @temporary_tables()
    def request_for(
        self,
        lookups: DataFrame,
        collections: Sequence[Collection],
        margin: Margin = Margin(),
    ) -> dict[Collection, ExtractSpec]:
        """Build extract specs for location-day lookups, limiting regions to their sampled years."""
        margin_days = margin.days or 0
        bound_exprs = expr(f"min(day) - {margin_days} AS first"), expr(
            f"max(day) + {margin_days} AS last"
        )
        location_ranges = materialise(
            lookups.groupBy(*COORDINATE_COLUMNS, F.year("day").alias("year")).agg(
                *bound_exprs
            )
        )
        locations = (
            _expand_to_neighbour_cells(location_ranges, collections, margin.cells)
            if margin.cells
            else location_ranges
        )
        if margin.days is None or not any(
            collection.period_days for collection in collections
        ):
            return self.request(locations, dict.fromkeys(collections))
        overall_bounds = location_ranges.selectExpr("min(first)", "max(last)").first()
        first_day, last_day = (day or date(1970, 1, 1) for day in overall_bounds)
        date_ranges = {
            collection: (first_day, last_day + timedelta(collection.period_days or 0))
            for collection in collections
        }
        partitions = _get_sampled_partitions(locations, collections)
        return {
            collection: spec._replace(regions_by_year=partitions[collection])
            for collection, spec in self.request(locations, date_ranges).items()
        }

    def read(self, request: Mapping[Collection, ExtractSpec]) -> Imagery:
        """Read the requested pixels in the raw pixel schema and log scan statistics."""
        imagery = {
            collection: self._pixels(collection)
            .filter(spec.holds_pixel())
            .select("image_id", "longitude", "latitude", "time", *collection.bands)
            for collection, spec in request.items()
        }
        if log.isEnabledFor(logging.INFO):
            for scan_stats in self.share_read(request).collect():
                log.info(
                    "%s: reading %d of %d files, at most %d of %d bytes", *scan_stats
                )
        return imagery

    def share_read(self, request: Mapping[Collection, ExtractSpec]) -> DataFrame:
        """Return each collection's file and byte counts, after partition pruning and in total."""
        stats_dfs = (
            list_files(self.spark, self._table(collection).path, _PARTITION_COLUMNS)
            .withColumn("opened", spec.holds_folder())
            .select(
                lit(collection.name).alias("collection"),
                expr("count_if(opened) AS files_read"),
                expr("count(*) AS files"),
                expr("nvl(sum(IF(opened, length, 0)), 0) AS bytes_read"),
                expr("nvl(sum(length), 0) AS bytes"),
            )
            for collection, spec in request.items()
        )
        return reduce(DataFrame.union, stats_dfs)

    def inventory(self, collections: Iterable[Collection]) -> DataFrame:
        """Count the stored ``pixels`` and distinct ``images`` per collection and year."""
        count_dfs = (
            self._pixels(collection)
            .groupBy(lit(collection.name).alias("collection"), "year")
            .agg(expr("count(*) AS pixels"), expr("count(DISTINCT image_id) AS images"))
            for collection in collections
        )
        return reduce(DataFrame.union, count_dfs)

    @temporary_tables()
    def _follow(self, inputs: Inputs, collection: Collection) -> int:
        if (listing := inputs.pixel_files(collection)) is None:
            self.write(inputs.imagery([collection]))
            return len(inputs.pixels(collection).inputFiles())
        table = self._table(collection)
        manifest = self._scenes(collection)
        files = materialise(listing)
        commit = table.new_commit()
        layout = [_cell_size(collection), *collection.bands]
        sync_state = self._followed(collection)
        is_append_only = (
            sync_state.get("layout") == layout
            and manifest.read().subtract(files).isEmpty()
        )
        pending_files = files.subtract(manifest.read()) if is_append_only else files
        paths = [file.path for file in pending_files.collect()]
        log.info("%s: %d raw files are new to the store", collection.name, len(paths))
        if is_append_only and not paths:
            return 0
        pixels = inputs.pixels(collection, paths)
        if is_append_only:
            sync_state["delivery"] += 1
            table.draft_addition(
                commit, _to_store_layout(pixels, collection, sync_state["delivery"])
            )
        else:
            sync_state = {"version": commit.version, "layout": layout, "delivery": 0}
            table.draft(
                commit, _to_store_layout(pixels, collection), _cell_size(collection)
            )
        manifest.draft(commit, files, json.dumps(sync_state))
        commit.publish()
        return len(paths)

    def _followed(self, collection: Collection) -> dict:
        """Return the manifest's sync state, or an empty dict if the table was since overwritten."""
        sync_state = json.loads(self._scenes(collection).note() or "{}")
        return (
            sync_state
            if sync_state.get("version") == self._table(collection).version()
            else {}
        )

    def _compact(self, collection: Collection, max_files: int) -> int:
        table = self._table(collection)
        pixels = self._pixels(collection)
        fragmented_partitions = (
            list_files(self.spark, table.path, _PARTITION_COLUMNS)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
            .filter(
                f"files > {max_files} AND bytes / files < {_TARGET_FILE_BYTES // 4}"
            )
            .groupBy("year")
            .agg(collect_list("region").alias("regions"), F.sum("bytes").alias("bytes"))
            .collect()
        )
        if not fragmented_partitions:
            return 0
        pixels_to_compact = pixels.filter(
            _partition_predicate(
                {row.year: row.regions for row in fragmented_partitions}
            )
        )
        num_partitions = math.ceil(
            sum(row.bytes for row in fragmented_partitions) / _TARGET_FILE_BYTES
        )
        commit = table.new_commit()
        table.draft_addition(
            commit, _cluster_by_spatial_curve(pixels_to_compact, num_partitions)
        )
        # Publish whole partition directories so that the compacted files replace the old ones.
        commit.places = sorted(set(map(posixpath.dirname, commit.places)))
        commit.publish()
        log.info(
            "%s: merged the files of %d folders", collection.name, len(commit.places)
        )
        return len(commit.places)

    def _pixels(self, collection: Collection) -> DataFrame:
        table = self._table(collection)
        pixels = table.read()
        if float(table.note()) != collection.resolution_m:
            raise SchemaError(f"{table.path} is laid out for cells of {table.note()} m")
        if missing_bands := [
            band for band in collection.bands if band not in pixels.columns
        ]:
            raise SchemaError(
                f"{table.path} was stored without the bands {missing_bands}"
            )
        return pixels

    def _table(self, collection: Collection) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/{collection.name}",
            partition_by=_PARTITION_COLUMNS,
        )

    def _scenes(self, collection: Collection) -> StoredTable:
        """Return the manifest table of the raw files ingested for a collection."""
        path = f"{self.folder}/{collection.name}.scenes"
        return StoredTable(self.spark, path, group=collection.name)


def load_imagery(
    lookups: DataFrame,
    inputs: Inputs,
    collections: Sequence[Collection],
    store_path: str | None,
    margin: Margin = Margin(),
) -> Imagery:
    """Load a superset of the pixels the lookups need, from the store if given or the raw tables."""
    if not store_path:
        return inputs.imagery(collections)
    store = PixelStore(inputs.spark, store_path)
    return store.read(store.request_for(lookups, collections, margin))


def imagery_version(
    inputs: Inputs, collections: Sequence[Collection], store_path: str | None
) -> str:
    """Return a version string for the source data that :func:`load_imagery` reads."""
    if not store_path:
        return inputs.imagery_version(collections)
    return PixelStore(inputs.spark, store_path).version(collections)


def _to_store_layout(
    pixels: DataFrame, collection: Collection, delivery: int = 0
) -> DataFrame:
    """Drop invalid raw pixels, add the store's columns and cluster the rows for writing."""
    valid_pixels = filter_complete_pixels(pixels, collection.bands).filter(
        is_finite_point("longitude", "latitude") & isnotnull("time")
    )
    indexed_pixels = with_curve_index(
        valid_pixels, collection.resolution_m, "longitude", "latitude"
    )
    year = _clamped_year(day_of_epoch_millis(col("time")))
    return _cluster_by_spatial_curve(
        indexed_pixels.withColumns({"year": year, "delivery": lit(delivery)})
    )


def _cluster_by_spatial_curve(
    pixels: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    # Unlike hashing the partition columns, range partitioning splits a skewed region across tasks.
    sort_columns = [*_PARTITION_COLUMNS, "curve", "time"]
    partitioned_pixels = pixels.repartitionByRange(
        *([num_partitions] if num_partitions else []), *sort_columns
    )
    return partitioned_pixels.sortWithinPartitions(*sort_columns)


def _expand_to_neighbour_cells(
    location_ranges: DataFrame, collections: Sequence[Collection], radius: int
) -> DataFrame:
    """Expand each location to all cell centres within ``radius`` cells, keeping its date range."""
    cell_sizes = lit(
        sorted({cell_degrees(collection.resolution_m) for collection in collections})
    )
    neighbours = location_ranges.withColumn("side", explode(cell_sizes))
    for axis in COORDINATE_COLUMNS:
        neighbours = neighbours.withColumn(
            "step", expr(f"explode(sequence(-{radius}, {radius}))")
        )
        neighbours = neighbours.withColumn(
            axis, expr(f"(floor({axis} / side) + 0.5D + step) * side")
        )
    return neighbours


def _get_sampled_partitions(
    location_ranges: DataFrame, collections: Sequence[Collection]
) -> dict[Collection, dict[int, list[int]]]:
    """Return the sampled regions by year for each time-varying collection.

    The collected result is bounded by the number of regions worldwide and ``_YEAR_BOUNDS``.
    """
    partition_dfs = []
    for index, collection in enumerate(collections):
        if collection.period_days:
            years = sequence(
                _clamped_year(col("first")),
                _clamped_year(col("last") + (collection.period_days - 1)),
            )
            columns = lit(index).alias("grid"), explode(years).alias("year"), "region"
            partition_dfs.append(
                with_curve_index(location_ranges, collection.resolution_m).select(
                    *columns
                )
            )
    regions_by_year = (
        reduce(DataFrame.union, partition_dfs)
        .groupBy("grid", "year")
        .agg(collect_set("region"))
    )
    partitions = {collection: {} for collection in collections}
    for index, year, regions in regions_by_year.collect():
        partitions[collections[index]][year] = regions
    return partitions


def _partition_predicate(regions_by_year: Mapping[int, Sequence[int]]) -> Column:
    predicates = [
        f"year = {year} AND region IN ({', '.join(map(str, sorted(regions)))})"
        for year, regions in sorted(regions_by_year.items())
    ]
    return expr(" OR ".join(predicates) or "false")


def _cell_size(collection: Collection) -> str:
    return str(float(collection.resolution_m))


def _clamped_year(day: Column) -> Column:
    return greatest(least(F.year(day), lit(_YEAR_BOUNDS[1])), lit(_YEAR_BOUNDS[0]))
