import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from aerocohort.kernels.tiff_reader import GeoTiff
from aerocohort.plans.rasters import export_collection_images, load_images
from aerocohort.settings import LANDCOVER, SURFACE
from tests.builders import centre, make_pixel
from tests.comparison import assert_same_rows, collect_rows

# Two bands of 20 rows and 18 columns, with 7 as the nodata value.
IMAGE = np.random.default_rng(0).integers(0, 9, (20, 18, 2))


def make_external_tiff(
    order="<", kind="i2", tiled=False, planar=False, **tag_overrides: list
) -> bytes:
    """Encode ``IMAGE`` as a third-party GeoTIFF with half-degree pixels and origin 10° E, 50° N."""
    tags = {256: [18], 257: [20], 258: [8 * int(kind[1])] * 2, 259: [1], 277: [2]}
    tags |= {
        339: ["uif".index(kind[0]) + 1] * 2,
        34735: [1, 1, 0, 1, 1024, 0, 1, 2],
        42113: b"7\0",
    }
    tags |= {
        284: [1 + planar],
        33550: [0.5, 0.5, 0.0],
        33922: [0.0, 0.0, 0.0, 10.0, 50.0, 0.0],
    }
    tags |= {
        int(name.removeprefix("tag_")): values for name, values in tag_overrides.items()
    }
    image = np.pad(IMAGE, [(0, 12), (0, 14), (0, 0)]) if tiled else IMAGE
    blocks = []
    for plane in np.split(image, 1 + planar, axis=2):
        for block_row, block_col in np.ndindex(2, 1 + tiled):
            block = plane[16 * block_row :][
                :16, 16 * block_col : 16 * (block_col + 1) if tiled else None
            ]
            block = np.diff(block, axis=1, prepend=0) if tags.get(317) == [2] else block
            raw_bytes = block.astype(order + kind).tobytes()
            blocks.append(raw_bytes if tags[259] == [1] else zlib.compress(raw_bytes))
    sizes = list(map(len, blocks))
    body = b"".join(blocks)
    offsets = (8 + np.cumsum([0, *sizes[:-1]])).tolist()
    tags |= {322: [16], 323: [16], 324: offsets, 325: sizes} if tiled else {}
    tags |= {} if tiled else {278: [16], 273: offsets, 279: sizes}
    directory = struct.pack(f"{order}H", len(tags))
    for tag, values in sorted(tags.items()):
        is_text = isinstance(values, bytes)
        is_float = isinstance(values[0], float)
        type_code, format_char = (
            (2, "B") if is_text else (12, "d") if is_float else (3, "H")
        )
        packed = struct.pack(f"{order}{len(values)}{format_char}", *values)
        if len(packed) > 4:
            body, packed = body + packed, struct.pack(f"{order}I", 8 + len(body))
        directory += struct.pack(f"{order}HHI4s", tag, type_code, len(values), packed)
    header = struct.pack(
        f"{order}2sHI", b"II" if order == "<" else b"MM", 42, 8 + len(body)
    )
    return header + body + directory + bytes(4)


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"order": ">", "kind": "f8"},
        {"tiled": True, "kind": "u1", "tag_259": [8]},
        {"planar": True, "kind": "f4"},
        {"order": ">", "tiled": True, "planar": True, "tag_259": [8], "tag_317": [2]},
        {
            "tag_34735": [1, 1, 0, 2, 1024, 0, 1, 2, 1025, 0, 1, 2],
            "tag_33922": [2.0, 1.0, 0.0, 11.25, 49.25, 0.0],
        },
    ],
)
def test_each_layout_decodes_to_the_same_pixels(layout):
    pixel_blocks = GeoTiff(make_external_tiff(**layout)).pixels(["band_2"])
    assert sorted(
        tuple(pixel) for _, block in pixel_blocks for pixel in block.T
    ) == sorted(
        (10.25 + column / 2, 49.75 - row / 2, value)
        for (row, column), value in np.ndenumerate(IMAGE[..., 1])
        if value != 7
    )


@pytest.mark.parametrize(
    "layout", [{"tag_259": [5]}, {"tag_34735": [1, 1, 0, 1, 1024, 0, 1, 1]}]
)
def test_decode_error_includes_file_name(spark, tmp_path, layout):
    (tmp_path / "relief").mkdir()
    (tmp_path / "relief" / "odd.tif").write_bytes(make_external_tiff(**layout))
    with pytest.raises(PySparkException, match="Cannot read relief/odd.tif"):
        load_images(spark, str(tmp_path), {"relief": ["band_1"]})


def test_exported_tiles_round_trip_regardless_of_file_name(
    spark, tables, tmp_path, output, caplog
):
    cells = {
        (5, -3): ("0", "1", "-2.5"),
        (1024, 7): ("masked", "1", "3"),
        (-900, 1023): ("4", "1", "x"),
    }
    input_dir = tables(
        surface_pixels=[
            make_pixel(SURFACE, time, *bands, **centre(SURFACE, *cell))
            for cell, bands in cells.items()
            for time in ("2022-01-01", "2023-01-01")
        ],
        landcover_pixels=[
            make_pixel(LANDCOVER, "2019-01-01", "50", **centre(LANDCOVER, 0, 0))
        ],
    )
    image_dir = tmp_path / "images"
    index_df = export_collection_images(
        spark,
        input_dir,
        [SURFACE, LANDCOVER],
        yearly=False,
        image_folder=str(image_dir),
    )
    exported_counts_df = (
        index_df.selectExpr("inline(arrays_zip(bands, band_pixels))")
        .groupBy("bands")
        .sum()
    )
    names = ("_hidden", "no ending", "x0_y0.TIFF")
    for file, name in zip(sorted(image_dir.glob("surface/*/*")), names):
        file.rename(image_dir / "surface" / name)
    Path(image_dir, "surface", "notes.txt").write_text("no image")

    requested_bands = {
        "surface": ["b4", "b2", "b9"],
        "landcover": LANDCOVER.bands,
        "ozone": ["o3"],
    }
    pixels_df = load_images(spark, str(image_dir), requested_bands, output)
    values = [("b4", 5, -3, 0.0), ("b2", 5, -3, -2.5), ("b2", 1024, 7, 3.0)]
    values += [("b4", -900, 1023, 4.0)]
    values += [(*LANDCOVER.bands, x, y, 50.0) for x in range(3) for y in range(3)]
    assert_same_rows(
        spark.read.parquet(f"{output}/image_pixels").drop("collection"),
        [
            (band, x, y, *centre(SURFACE, x, y).values(), value)
            for band, x, y, value in values
        ],
    )
    assert_same_rows(
        pixels_df.groupBy("band").count(), exported_counts_df.filter("bands != 'b3'")
    )
    assert (
        "Unknown collection ozone" in caplog.text
        and "bands ['b9'] of surface" in caplog.text
    )
    assert collect_rows(load_images(spark, str(image_dir), {"ozone": ["o3"]})) == []
