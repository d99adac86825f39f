"""Write rasters as GeoTIFF tiles and read GeoTIFFs back as pixel rows."""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aerocohort.functions.geo import cell_degrees
from aerocohort.kernels.files import TEMP_SUFFIX, FolderWriter
from aerocohort.kernels.geotiff import (
    encode_geotiff,
    rasterize_tile,
    map_pixels_to_cells,
)
from aerocohort.kernels.tiff_reader import decode_files
from aerocohort.settings import Collection
from aerocohort.sources.files import FILE_COLUMN, SharedPath, read_files
from aerocohort.sources.workspace import create_small_df

TILE_PIXELS = 1024

_TILE_KEY = ("year", "tile_x", "tile_y")
_INDEX_SCHEMA = (
    "collection string, year bigint, path string, west double, south double, east double, "
    "north double, width bigint, height bigint, data_pixels bigint, file_bytes bigint, "
    "bands array<string>, band_pixels array<bigint>"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PIXEL_SCHEMA = (
    "collection string, band string, cell_x bigint, cell_y bigint, longitude double, "
    "latitude double, value double"
)


def write_tiles(
    cells: DataFrame,
    collection: Collection,
    output_dir: str,
    scale_m: float,
    num_partitions: int,
) -> DataFrame:
    """Lazily write one GeoTIFF per ``year`` and tile, returning one index row per file.

    ``cells`` holds the collection's bands per cell and year, where a null year means all time. Each
    pixel takes the value of the cell under its centre. Tiles cover a fixed area to bound task
    memory, and each image is cropped to the extent of its cells. ``num_partitions`` is explicit
    rather than derived from the input size, because a few cells can produce a large image.
    """
    output_uri = SharedPath(cells.sparkSession, output_dir).uri()
    name = collection.name
    bands = collection.bands
    tile_size = TILE_PIXELS
    cells_per_pixel = scale_m / collection.resolution_m
    pixel_degrees = cell_degrees(scale_m)

    def write_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        year, tile_x, tile_y = (part.as_py() for part in key)
        cell_x = tile["cell_x"].to_numpy()
        cell_y = tile["cell_y"].to_numpy()
        columns, column_cells = map_pixels_to_cells(
            cell_x, tile_x * tile_size, tile_size, cells_per_pixel
        )
        rows, row_cells = map_pixels_to_cells(
            cell_y, tile_y * tile_size, tile_size, cells_per_pixel
        )
        values = np.column_stack([tile[band].to_numpy() for band in bands])
        scanlines, scanline_indices = rasterize_tile(
            cell_x, cell_y, values, column_cells, row_cells[::-1]
        )
        data_pixels = (
            (~np.isnan(scanlines)).any(axis=2).sum(axis=1)[scanline_indices].sum()
        )
        if not data_pixels:
            return pa.table({})
        west = columns[0] * pixel_degrees
        north = (rows[-1] + 1) * pixel_degrees
        path = f"{name}/{'all' if year is None else year}/x{tile_x}_y{tile_y}.tif"
        content = encode_geotiff(
            scanlines, scanline_indices, bands, (north, west), pixel_degrees
        )
        FolderWriter(output_uri).put(path, content)
        index_row = {
            "collection": name,
            "year": pa.scalar(year, pa.int64()),
            "path": f"{output_uri}/{path}",
            "west": west,
            "south": rows[0] * pixel_degrees,
            "east": (columns[-1] + 1) * pixel_degrees,
            "north": north,
            "width": len(columns),
            "height": len(rows),
            "data_pixels": data_pixels,
            "file_bytes": len(content),
            "bands": bands,
            "band_pixels": (~np.isnan(scanlines))
            .sum(axis=1)[scanline_indices]
            .sum(axis=0),
        }
        return pa.Table.from_pylist([index_row])

    cells_per_tile = tile_size * cells_per_pixel
    for axis in "xy":
        first_tile, last_tile = (
            f"floor((cell_{axis} + {edge}) / {cells_per_tile!r}D)" for edge in (0, 1)
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    return (
        cells.repartition(num_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(write_tile, _INDEX_SCHEMA)
    )


def read_tiles(
    spark: SparkSession,
    input_dir: str,
    bands_by_collection: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Read each collection's GeoTIFFs as one row per selected band and pixel with data.

    Files are detected by their magic bytes rather than their names, and each task decodes one file
    at a time. The cell size is the file's own pixel size. Each selected band present in a file also
    produces one row with a null ``value``.
    """
    if not bands_by_collection:
        return create_small_df(spark, [], _PIXEL_SCHEMA)
    non_temp_pattern = rf".*(?<!{re.escape(TEMP_SUFFIX)})"
    file_dfs = (
        read_files(
            spark,
            f"{input_dir}/{name}",
            _FILE_SCHEMA,
            "",
            non_temp_pattern,
            format="binaryFile",
        )
        .filter("hex(substring(content, 1, 3)) IN ('49492A', '49492B', '4D4D00')")
        .select(
            lit(name).alias("collection"), col(FILE_COLUMN).alias("path"), "content"
        )
        for name in bands_by_collection
    )
    decode = partial(decode_files, dict(bands_by_collection))
    return reduce(DataFrame.union, file_dfs).mapInArrow(decode, _PIXEL_SCHEMA)
