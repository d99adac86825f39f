"""Raster jobs: composites, regridding, gap filling, band exports and GeoTIFF I/O."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, collect_set, expr, inline, lit

from aerocohort.concurrency import parallel_map
from aerocohort.functions.geo import CELL_COLUMNS, in_lon_lat_bounds
from aerocohort.functions.instants import from_epoch_millis
from aerocohort.operators.gap_fill import fill_gaps
from aerocohort.operators.observed import ObservedFrame
from aerocohort.operators.ordered import quantile, rank_values
from aerocohort.operators.pixels import (
    extract_primary_band,
    to_gridded_pixels,
    parse_located_pixels,
    with_grid_cell,
    filter_valid_pixels,
)
from aerocohort.session import get_shuffle_partitions
from aerocohort.settings import AOD, COLLECTIONS, WEATHER, Collection
from aerocohort.sources.files import SharedPath
from aerocohort.sources.images import read_tiles, write_tiles
from aerocohort.sources.inputs import Imagery, Inputs
from aerocohort.sources.schemas import pixel_table_name
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

STANDARD_BANDS = {collection.name: collection.bands for collection in COLLECTIONS}


def aod_monthly_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's monthly median AOD and its anomaly from the cell's all-time median.

    Each value is counted under both its month and a null month representing all time, so both
    exact medians can be computed with a single sort.
    """
    keys = [*CELL_COLUMNS, "month_start"]
    histogram = (
        extract_primary_band(Inputs(spark, data_dir).pixels(AOD), AOD)
        .withColumn("month_start", expr("explode(array(trunc(day, 'month'), NULL))"))
        .groupBy(*keys, "value")
        .agg(
            expr("count(*) AS count"),
            expr("bit_or(shiftleft(1L, day(day))) AS day_bits"),
        )
    )
    baseline = expr("max(IF(month_start IS NULL, median_aod, NULL))").over(
        Window.partitionBy(*CELL_COLUMNS)
    )
    return (
        rank_values(histogram, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS samples"),
            expr("bit_count(bit_or(day_bits)) AS clear_days"),
            quantile(0.5).alias("median_aod"),
            expr("max(value) AS max_aod"),
        )
        .withColumn("anomaly", col("median_aod") - baseline)
        .filter("month_start IS NOT NULL")
    )


def aod_weather_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample AOD pixels to the coarser weather grid and align both datasets by day."""
    inputs = Inputs(spark, data_dir)
    keys = [*CELL_COLUMNS, "day"]
    aod_pixels = parse_located_pixels(inputs.pixels(AOD), AOD.bands)
    aerosol = with_grid_cell(aod_pixels, WEATHER.resolution_m).selectExpr(
        *keys, "true AS is_aerosol", "optical_depth_047 AS aod"
    )
    weather = to_gridded_pixels(inputs.pixels(WEATHER), WEATHER).selectExpr(
        *keys, "relative_humidity_2m_above_ground AS humidity"
    )
    return (
        aerosol.unionByName(weather, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("count(is_aerosol) AS pixels"),
            expr("try_divide(count(aod), count(is_aerosol)) AS clear_share"),
            expr("avg(aod) AS aod"),
            expr("avg(humidity) AS humidity"),
        )
    )


def aod_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill cloud gaps in the daily AOD grid, working inward from their edges."""
    pixels = parse_located_pixels(Inputs(spark, data_dir).pixels(AOD), AOD.bands)
    grid = (
        with_grid_cell(pixels, AOD.resolution_m)
        .groupBy(*CELL_COLUMNS, "day")
        .agg(avg("optical_depth_047").alias("value"))
    )
    return fill_gaps(grid).withColumnsRenamed({"value": "aod", "ring": "fill_round"})


def export_collection_bands(
    spark: SparkSession,
    data_dir: str,
    collections: Sequence[Collection] = COLLECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Write the selected bands as numeric columns, one table per collection, and return a summary.

    Reruns overwrite the tables. Unknown collections and bands are logged and skipped.
    """
    folder = resolve_output_folder(spark, output)
    imagery = _load_available_imagery(Inputs(spark, data_dir), collections)

    def export_collection(collection: Collection) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{collection.name}")
        valid_pixels = filter_valid_pixels(imagery[collection], collection)
        table.replace(
            valid_pixels.select(
                "image_id", "longitude", "latitude", "time", *collection.bands
            )
        )
        return _summarise_bands(table.read(), collection)

    return reduce(DataFrame.union, parallel_map(spark, export_collection, imagery))


def export_collection_images(
    spark: SparkSession,
    data_dir: str,
    collections: Sequence[Collection] = COLLECTIONS,
    scale_m: float = 30,
    output: str | None = None,
    yearly: bool = True,
    image_folder: str | None = None,
) -> DataFrame:
    """Export composites of each collection as GeoTIFF tiles and return the tile index.

    A composite holds each cell's mean (or mode, for categorical collections), per year if ``yearly``
    is set and over all time otherwise. Files are written to ``image_folder``, which must be new or
    empty and defaults to a subfolder of the output. The index is saved to the ``image_index`` table
    only after all files are written.
    """
    folder = resolve_output_folder(spark, output)
    tile_folder = image_folder or f"{folder}/images-{uuid.uuid4().hex[:8]}"
    if SharedPath(spark, tile_folder).children():
        raise FileExistsError(f"{tile_folder} already holds files")
    year = F.year("day") if yearly else lit(None).cast("int")
    imagery = _load_available_imagery(Inputs(spark, data_dir), collections)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // len(imagery),
    )
    tiles = []
    for collection, pixels in imagery.items():
        agg_template = "mode(`{}`, true)" if collection.holds_classes else "avg(`{}`)"
        composite = (
            to_gridded_pixels(
                pixels.filter(in_lon_lat_bounds("longitude", "latitude")), collection
            )
            .filter("day IS NOT NULL")
            .groupBy(year.alias("year"), *CELL_COLUMNS)
            .agg(
                *(
                    expr(agg_template.format(band)).alias(band)
                    for band in collection.bands
                )
            )
        )
        tiles.append(
            write_tiles(composite, collection, tile_folder, scale_m, num_partitions)
        )
    index = StoredTable(spark, f"{folder}/image_index")
    index.replace(reduce(DataFrame.union, tiles))
    return index.read()


def load_images(
    spark: SparkSession,
    data_dir: str,
    bands: Mapping[str, Sequence[str]] = STANDARD_BANDS,
    output: str | None = None,
) -> DataFrame:
    """Load selected bands from a folder or bucket of GeoTIFFs into the ``image_pixels`` table.

    Each collection is read from the subfolder with its name. Georeferencing, pixel size, band names
    and the nodata value come from each file's metadata. The result has one row per pixel and band
    with a non-null value. Unknown collections and bands are logged and skipped.
    """
    folders = SharedPath(spark, data_dir).children()
    bands_to_read = {name: bands[name] for name in bands if name in folders}
    for name in bands.keys() - bands_to_read.keys():
        log.warning("Unknown collection %s is passed over", name)
    band_names_metric = collect_set(array("collection", "band")).alias("names")
    pixels = ObservedFrame(
        read_tiles(spark, data_dir, bands_to_read), band_names_metric
    )
    table = StoredTable(spark, resolve_output_folder(spark, output, "image_pixels"))
    table.replace(pixels.rows.filter("value IS NOT NULL"))
    observed_bands = pixels.aggregates().first().names
    for name in bands_to_read:
        if missing_bands := [
            band for band in bands[name] if [name, band] not in observed_bands
        ]:
            log.warning("Unknown bands %s of %s are passed over", missing_bands, name)
    return table.read()


def _load_available_imagery(
    inputs: Inputs, collections: Iterable[Collection]
) -> Imagery:
    """Load pixels for the requested collections, skipping missing collections and bands."""

    def select_available_bands(collection: Collection) -> Collection | None:
        columns = inputs.stored_types(pixel_table_name(collection))
        if not columns:
            log.warning("Unknown collection %s is passed over", collection.name)
        elif missing_bands := [
            band for band in collection.bands if band not in columns
        ]:
            log.warning(
                "Unknown bands %s of %s are passed over", missing_bands, collection.name
            )
        bands = tuple(band for band in collection.bands if band in columns)
        return replace(collection, bands=bands) if bands else None

    available = [
        item
        for item in parallel_map(inputs.spark, select_available_bands, collections)
        if item
    ]
    if not available:
        raise ValueError(
            f"None of the chosen collections and bands is in {inputs.folder}"
        )
    return inputs.imagery(available)


def _summarise_bands(pixels: DataFrame, collection: Collection) -> DataFrame:
    """Compute one row of summary statistics per band in a single pass over the pixels."""
    band_stats_sql = ", ".join(
        f"struct('{band}' AS band, count(`{band}`) AS numbers,"
        f" min(`{band}`) AS min_value, max(`{band}`) AS max_value)"
        for band in collection.bands
    )
    return (
        pixels.agg(
            expr("count(*) AS pixels"),
            expr("count(DISTINCT image_id) AS images"),
            from_epoch_millis(F.min("time")).alias("first_time"),
            from_epoch_millis(F.max("time")).alias("last_time"),
            expr(f"array({band_stats_sql}) AS bands"),
        )
        .select("*", lit(collection.name).alias("collection"), inline("bands"))
        .select(
            "collection",
            "band",
            "pixels",
            "images",
            "first_time",
            "last_time",
            "numbers",
            "min_value",
            "max_value",
        )
    )
