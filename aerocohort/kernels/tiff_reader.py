"""Decode a GeoTIFF in geographic coordinates, one strip or tile at a time.

Supports both byte orders, integer or float samples, interleaved or planar bands, and uncompressed
or deflate-compressed data. Other TIFF variants are rejected.
"""

import math
import struct
import zlib
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa

# TIFF tags used by the reader.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_SAMPLES = 277
_PLANES = 284
_STRIP_OFFSETS = 273
_STRIP_ROWS = 278
_STRIP_SIZES = 279
_PREDICTOR = 317
_FORMAT = 339
_TILE_WIDTH = 322
_TILE_HEIGHT = 323
_TILE_OFFSETS = 324
_TILE_SIZES = 325
_SCALE = 33550
_TIE_POINT = 33922
_GEO_KEYS = 34735
_METADATA = 42112
_NO_DATA = 42113

# NumPy dtype codes for TIFF field types and sample formats, and the relevant GeoTIFF keys.
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 12: "f8"}
_SAMPLE_FORMATS = {1: "u", 2: "i", 3: "f"}
_MODEL_KEY = 1024
_GEOGRAPHIC = 2
_RASTER_KEY = 1025
_PIXEL_IS_POINT = 2
_DECOMPRESSORS = {1: bytes, 8: zlib.decompress, 32946: zlib.decompress}

# Approximate number of rows (one per pixel and band) to buffer before emitting batches.
_BATCH_ROWS = 2**16


class GeoTiff:
    """Reader for a file's first image. Bands without a description are named ``band_1``, etc."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._order = {b"II*\0": "<", b"MM\0*": ">"}.get(content[:4])
        if not self._order:
            raise ValueError("it is no TIFF with 32-bit offsets")
        self._fields = fields = dict(self._read_fields())
        geo_keys = dict(
            zip(fields.get(_GEO_KEYS, [])[4::4], fields.get(_GEO_KEYS, [])[7::4])
        )
        if (
            geo_keys.get(_MODEL_KEY) != _GEOGRAPHIC
            or not {_SCALE, _TIE_POINT} <= fields.keys()
        ):
            raise ValueError("it is no north-up image in longitude and latitude")
        if self._one(_COMPRESSION) not in _DECOMPRESSORS or self._one(_PREDICTOR) > 2:
            raise ValueError(
                "only deflate, with or without differencing, is understood"
            )
        column, row, _, longitude, latitude, _ = fields[_TIE_POINT][:6]
        centre_offset = 0 if geo_keys.get(_RASTER_KEY) == _PIXEL_IS_POINT else 0.5
        self.pixel_width, self.pixel_height, _ = fields[_SCALE]
        self._first_x = longitude + (centre_offset - column) * self.pixel_width
        self._first_y = latitude - (centre_offset - row) * self.pixel_height
        self.bands = [f"band_{index + 1}" for index in range(self._one(_SAMPLES))]
        for item in ElementTree.fromstring(self._text(_METADATA) or "<none/>"):
            if item.get("role") == "description":
                self.bands[int(item.get("sample"))] = item.text

    def pixels(self, bands: Sequence[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Yield the longitudes, latitudes and values of valid pixels, per block and band."""
        no_data = float(self._text(_NO_DATA) or "nan")
        for first_band, top, left, block in self._blocks():
            for band, values in zip(self.bands[first_band:], np.moveaxis(block, 2, 0)):
                if (
                    band in bands
                    and (valid_mask := np.isfinite(values) & (values != no_data)).any()
                ):
                    rows, columns = np.nonzero(valid_mask)
                    longitudes = self._first_x + (left + columns) * self.pixel_width
                    latitudes = self._first_y - (top + rows) * self.pixel_height
                    yield band, np.stack([longitudes, latitudes, values[valid_mask]])

    def _blocks(self) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield the band, row and column offsets and unpadded samples of each strip or tile."""
        width = self._one(_WIDTH)
        height = self._one(_HEIGHT)
        is_tiled = _TILE_WIDTH in self._fields
        block_height = self._one(_TILE_HEIGHT if is_tiled else _STRIP_ROWS, height)
        block_width = self._one(_TILE_WIDTH, width)
        bands_per_block = len(self.bands) if self._one(_PLANES) == 1 else 1
        itemsize = self._one(_BITS) // 8
        block_indices = np.ndindex(
            len(self.bands),
            math.ceil(height / block_height),
            math.ceil(width / block_width),
        )
        range_tags = (
            (_TILE_OFFSETS, _TILE_SIZES) if is_tiled else (_STRIP_OFFSETS, _STRIP_SIZES)
        )
        for (band, block_row, block_col), start, length in zip(
            block_indices, *map(self._fields.get, range_tags)
        ):
            # A zero-length block is sparse: it was omitted because it contains only nodata.
            compressed = self._content[start : start + length]
            decompressed = compressed and _DECOMPRESSORS[self._one(_COMPRESSION)](
                compressed
            )
            bits = np.frombuffer(decompressed, f"{self._order}u{itemsize}").reshape(
                -1, block_width, bands_per_block
            )
            if self._one(_PREDICTOR) == 2:
                bits = bits.cumsum(axis=1, dtype=f"u{itemsize}")
            block = bits.astype(f"u{itemsize}").view(
                f"{_SAMPLE_FORMATS[self._one(_FORMAT)]}{itemsize}"
            )
            top = block_row * block_height
            left = block_col * block_width
            yield band, top, left, block[: height - top, : width - left]

    def _read_fields(self) -> Iterator[tuple[int, list]]:
        (ifd_offset,) = struct.unpack_from(f"{self._order}I", self._content, 4)
        (entry_count,) = struct.unpack_from(
            f"{self._order}H", self._content, ifd_offset
        )
        for entry_offset in range(
            ifd_offset + 2, ifd_offset + 2 + 12 * entry_count, 12
        ):
            tag, field_type, length, value_offset = struct.unpack_from(
                f"{self._order}HHII", self._content, entry_offset
            )
            if field_type in _FIELD_TYPES:
                dtype = np.dtype(self._order + _FIELD_TYPES[field_type])
                value_offset = (
                    value_offset if length * dtype.itemsize > 4 else entry_offset + 8
                )
                yield tag, np.frombuffer(
                    self._content, dtype, length, value_offset
                ).tolist()

    def _one(self, tag: int, default: int = 1) -> int:
        return self._fields.get(tag, [default])[0]

    def _text(self, tag: int) -> str:
        return bytes(self._fields.get(tag, [])).rstrip(b"\0").decode()


def decode_files(
    chosen: Mapping[str, Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode (``collection``, ``path``, ``content``) rows into pixel rows for the selected bands.

    Each selected band in a file also emits one null-valued marker row to record that it exists.
    """
    for file in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        try:
            yield from _decode_image(
                file["collection"], GeoTiff(file["content"]), chosen
            )
        except (
            ValueError,
            KeyError,
            struct.error,
            zlib.error,
            ElementTree.ParseError,
        ) as exc:
            raise ValueError(
                f"Cannot read {file['collection']}/{file['path']}: {exc}"
            ) from exc


def _decode_image(
    collection: str, image: GeoTiff, chosen: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    def build_batch(band: str, chunks: list[np.ndarray]) -> pa.RecordBatch:
        longitudes, latitudes, values = np.concatenate(chunks, axis=1)
        return pa.record_batch(
            {
                "collection": pa.repeat(collection, len(values)),
                "band": pa.repeat(band, len(values)),
                "cell_x": np.floor(longitudes / image.pixel_width).astype(np.int64),
                "cell_y": np.floor(latitudes / image.pixel_height).astype(np.int64),
                "longitude": longitudes,
                "latitude": latitudes,
                "value": pa.array(values, from_pandas=True),
            }
        )

    bands = [band for band in image.bands if band in chosen[collection]]
    buffers = {band: [np.array([[0], [0], [np.nan]])] for band in bands}
    row_count = 0
    for band, chunk in image.pixels(bands):
        buffers.setdefault(band, []).append(chunk)
        if (row_count := row_count + chunk.shape[1]) >= _BATCH_ROWS:
            yield from map(build_batch, buffers, buffers.values())
            buffers, row_count = {}, 0
    yield from map(build_batch, buffers, buffers.values())
