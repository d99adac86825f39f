"""Encode a raster tile as a float32 GeoTIFF in geographic coordinates (WGS 84)."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

_HEADER_BYTES = 8

# TIFF field type codes for the NumPy dtypes used here.
_FIELD_TYPES = {"u1": 2, "<u2": 3, "<u4": 4, "<f8": 12}

# GeoTIFF keys, version 1.1.0: geographic model type, PixelIsArea and EPSG:4326.
_GEO_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)


def map_pixels_to_cells(
    cells: np.ndarray, first_pixel: int, pixel_count: int, cells_per_pixel: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pixels within the cells' extent along one tile axis, and each pixel's cell."""
    pixels = first_pixel + np.arange(pixel_count)
    pixel_cells = np.floor((pixels + 0.5) * cells_per_pixel)
    in_bounds = (pixel_cells >= cells.min()) & (pixel_cells <= cells.max())
    return pixels[in_bounds], pixel_cells[in_bounds]


def rasterize_tile(
    cell_x: np.ndarray,
    cell_y: np.ndarray,
    values: np.ndarray,
    column_cells: np.ndarray,
    row_cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Rasterize per-cell band values, given the cell index of each pixel column and row.

    Pixel rows within one row of cells are identical, so this returns the distinct scanlines and
    the scanline index of each image row. Pixels without a cell are NaN.
    """
    columns, column_indices = np.unique(cell_x, return_inverse=True)
    rows, row_indices = np.unique(cell_y, return_inverse=True)
    grid = np.full((len(rows) + 1, len(columns) + 1, values.shape[1]), np.nan, "<f4")
    grid[row_indices, column_indices] = values
    return grid[:, _lookup_indices(columns, column_cells)], _lookup_indices(
        rows, row_cells
    )


def _lookup_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return np.where(
        np.isin(lookup_keys, sorted_keys),
        np.searchsorted(sorted_keys, lookup_keys),
        len(sorted_keys),
    )


def encode_geotiff(
    scanlines: np.ndarray,
    scanline_indices: np.ndarray,
    bands: Sequence[str],
    north_west: tuple[float, float],
    pixel_degrees: float,
) -> bytes:
    """Encode the output of :func:`rasterize_tile` as a GeoTIFF. Repeated rows share one strip."""
    strips = [zlib.compress(scanline.tobytes(), 1) for scanline in scanlines]
    sizes = np.array([len(strip) for strip in strips])
    offsets = _HEADER_BYTES + np.cumsum(sizes) - sizes
    north, west = north_west
    band_metadata = "".join(
        f'<Item name="DESCRIPTION" sample="{index}" role="description">{band}</Item>'
        for index, band in enumerate(bands)
    )
    fields = {
        256: np.array([scanlines.shape[1]], "<u4"),  # width
        257: np.array([len(scanline_indices)], "<u4"),  # height
        258: np.full(len(bands), 32, "<u2"),  # bits per sample
        259: np.array([8], "<u2"),  # compression: deflate
        262: np.array([1], "<u2"),  # photometric interpretation: greyscale
        273: offsets[scanline_indices].astype("<u4"),  # strip offsets
        277: np.array([len(bands)], "<u2"),  # samples per pixel
        278: np.array([1], "<u4"),  # rows per strip
        279: sizes[scanline_indices].astype("<u4"),  # strip byte counts
        284: np.array([1], "<u2"),  # planar configuration: interleaved
        338: np.zeros(len(bands) - 1, "<u2"),  # extra samples: unspecified
        339: np.full(len(bands), 3, "<u2"),  # sample format: float
        33550: np.array([pixel_degrees, pixel_degrees, 0], "<f8"),  # pixel scale
        33922: np.array([0, 0, 0, west, north, 0], "<f8"),  # tie point
        34735: np.array(_GEO_KEYS, "<u2"),  # coordinate system
        42112: np.frombuffer(
            f"<GDALMetadata>{band_metadata}</GDALMetadata>\0".encode(), "u1"
        ),
        42113: np.frombuffer(b"nan\0", "u1"),  # nodata value
    }
    return _tiff_file(
        b"".join(strips), {tag: values for tag, values in fields.items() if values.size}
    )


def _tiff_file(body: bytes, fields: dict[int, np.ndarray]) -> bytes:
    """Build a little-endian TIFF: header, image data, out-of-line field values and the IFD."""
    type_codes = {np.dtype(name): code for name, code in _FIELD_TYPES.items()}
    ifd = struct.pack("<H", len(fields))
    body += bytes(len(body) % 2)
    for tag, values in fields.items():
        content = values.tobytes()
        if len(content) > 4:
            value_offset = struct.pack("<I", _HEADER_BYTES + len(body))
            body = body + content + bytes(len(content) % 2)
            content = value_offset
        ifd += struct.pack(
            "<HHI4s", tag, type_codes[values.dtype], len(values), content
        )
    return (
        struct.pack("<2sHI", b"II", 42, _HEADER_BYTES + len(body))
        + body
        + ifd
        + bytes(4)
    )
