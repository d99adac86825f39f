import logging
import math
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from aerocohort.functions.geo import cell_degrees
from aerocohort.operators.curves import MAX_GAPS, compute_coverings, with_curve_index
from aerocohort.operators.extents import MAX_BOXES, Extent
from aerocohort.operators.sampling import prefilter_pixels
from aerocohort.plans.imagery import (
    city_imagery_series,
    cohort_place_features,
    daily_place_features,
    latest_sample_features,
    nearest_aod_pixel,
    sample_coverage,
    sample_static,
    sample_variable,
    weather_at_reading_time,
)
from aerocohort.plans.stages import satellite_features
from aerocohort.session import session_settings
from aerocohort.settings import AOD, DEFAULTS, POPULATION
from aerocohort.sources.inputs import Inputs, SchemaError
from aerocohort.sources.pixel_store import ANY_TIME, Margin, PixelStore
from aerocohort.sources.workspace import create_small_df
from tests.builders import add_files, centre, make_dataframe, make_pixel, reading
from tests.comparison import assert_same_rows

YEAR = date(2023, 1, 1), date(2024, 1, 1)


@pytest.fixture(scope="module")
def whole_store(spark, awkward_dir, tmp_path_factory):
    store = PixelStore(spark, str(tmp_path_factory.mktemp("pixels")))
    store.write(Inputs(spark, awkward_dir).imagery())
    return store.folder


def make_random_places(spark, count: int):
    rng = random.Random(count)
    places = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]
    return create_small_df(
        spark, [*places, (180.0, -90.0), (-1e300, 500.0)], "x double, y double"
    )


@pytest.mark.parametrize("resolution_m", [30, 27830])
def test_curve_index_is_z_order_of_cell_coordinates(spark, resolution_m):
    cell_size = cell_degrees(resolution_m)
    for row in with_curve_index(make_random_places(spark, 50), resolution_m).collect():
        bounds = math.ceil(180 / cell_size), math.ceil(90 / cell_size)
        x, y = (
            min(max(math.floor(coord / cell_size), -b), b) + b
            for coord, b in zip(row, bounds)
        )
        assert row.curve == int("".join(map("".join, zip(f"{y:032b}", f"{x:032b}"))), 2)


@pytest.mark.parametrize("count", [3, 2000])
def test_covering_contains_all_places_with_bounded_range_count(spark, count):
    places_df = make_random_places(spark, count)
    for resolution_m, covering in zip(
        (30, 27830), compute_coverings(places_df, (30, 27830))
    ):
        covered_df = with_curve_index(places_df, resolution_m).filter(
            covering.holds_region() & covering.holds_curve()
        )
        assert covered_df.count() == count + 2 and len(covering.ranges) <= MAX_GAPS + 1
        assert count > 3 or all(low == high for low, high in covering.ranges)


def test_prunes_files_between_distant_cities(spark, tables, output, caplog):
    caplog.set_level(logging.INFO, "aerocohort")
    longitudes = (-120.0, -60.0, 0.0, 60.0, 120.0)
    times = ("2022-12-31", "2023-03-01", "2024-01-01")
    cities = [
        ("[West]", -120.0),
        ("[West,West]", -120.00001),
        ("[East]", 120.0),
        ("[Mid]", 0.0),
    ]
    input_dir = tables(
        readings=[reading(n, city=city, x=x) for n, (city, x) in enumerate(cities)],
        aod_pixels=[
            make_pixel(AOD, t, v, x=x)
            for x in longitudes
            for t in times
            for v in "114x"
        ],
        population_pixels=[
            make_pixel(POPULATION, "2015-01-01", str(x), x=x) for x in longitudes
        ],
    )
    settings = replace(DEFAULTS, collections=(AOD, POPULATION))
    PixelStore(spark, output).write(
        Inputs(spark, input_dir).imagery(settings.collections)
    )
    # Corrupt the files that should be pruned, so the query fails if it opens any of them.
    for file in Path(output).glob("[!_]*/*/*/*.parquet"):
        (longitude,) = set(pq.ParquetFile(file).read()["longitude"].to_pylist())
        if abs(longitude) != 120 or file.parent.name in ("year=2022", "year=2024"):
            file.write_bytes(b"x" * 100)
    assert_same_rows(
        city_imagery_series(
            spark, input_dir, settings, output, ["West", "East"], *YEAR
        ),
        [
            ("West", *AOD.bands, date(2023, 3, 1), 3, 1, 2.0),
            ("East", *AOD.bands, date(2023, 3, 1), 3, 1, 2.0),
            ("West", *POPULATION.bands, date(2015, 1, 1), 1, 1, -120.0),
            ("East", *POPULATION.bands, date(2015, 1, 1), 1, 1, 120.0),
        ],
    )
    assert "aod: reading 2 of 15 files" in caplog.text
    assert "population: reading 2 of 5 files" in caplog.text


def test_prunes_year_partitions_per_region(spark, output):
    days = [f"{year}-01-01" for year in range(2020, 2025)]
    pixels = [
        make_pixel(AOD, day, day[:4], x=x) for x in (-120.0, 120.0) for day in days
    ]
    store = PixelStore(spark, output)
    store.write({AOD: make_dataframe(spark, "aod_pixels", pixels)})
    lookup_rows = [
        (-120.0, date(2020, 1, 1)),
        (-120.0, date(2024, 1, 1)),
        (120.0, date(2021, 12, 31)),
    ]
    lookups = create_small_df(spark, lookup_rows, "x double, day date").withColumn(
        "y", lit(20.0)
    )

    def get_years_read(lookups, margin: Margin) -> list[str]:
        request = store.request_for(lookups, [AOD], margin)
        rows = sorted(
            store.read(request)[AOD].select("longitude", *AOD.bands).collect()
        )
        assert store.share_read(request).first().files_read == len(rows)
        return [
            " ".join(year for x, year in rows if x == longitude)
            for longitude in (-120, 120)
        ]

    assert get_years_read(lookups, Margin()) == ["2020 2024", "2021 2022"]
    assert get_years_read(lookups, Margin(days=1)) == ["2020 2023 2024", "2021 2022"]
    assert get_years_read(lookups, ANY_TIME) == ["2020 2021 2022 2023 2024"] * 2
    assert get_years_read(lookups.limit(0), Margin(1, 1)) == ["", ""]


def test_cell_margin_extends_into_adjacent_region(spark, output):
    boundary_x = 20 * 1024 - math.ceil(180 / cell_degrees(POPULATION.resolution_m))
    places = {
        offset: centre(POPULATION, boundary_x + offset, 0) for offset in range(-9, 9)
    }
    pixels = [
        make_pixel(POPULATION, "2020-01-01", str(offset), **coords)
        for offset, coords in places.items()
    ]
    store = PixelStore(spark, output)
    store.write({POPULATION: make_dataframe(spark, "population_pixels", pixels)})
    lookups = create_small_df(
        spark, [(*places[0].values(), YEAR[0])], "x double, y double, day date"
    )
    request = store.request_for(lookups, [POPULATION], Margin(cells=2))
    offsets = {int(row[-1]) for row in store.read(request)[POPULATION].collect()}
    assert len(request[POPULATION].cover.regions) == 2
    assert set(range(-2, 3)) <= offsets <= set(range(-4, 4))


def test_skips_row_groups_between_places_within_region(spark, output):
    cells = [(3 * x, 3 * y) for x in range(100) for y in range(100)]
    pixels = [
        make_pixel(POPULATION, "2020-01-01", "1", **centre(POPULATION, *cell))
        for cell in cells
    ]
    store = PixelStore(spark, output)
    with session_settings(spark, {"parquet.block.row.count.limit": "100"}):
        store.write({POPULATION: make_dataframe(spark, "population_pixels", pixels)})
    corners = [
        tuple(centre(POPULATION, *cell).values()) for cell in (cells[0], cells[-1])
    ]
    request = store.request(
        create_small_df(spark, corners, "x double, y double"), {POPULATION: YEAR}
    )
    result_df = store.read(request)[POPULATION]
    assert len(result_df.collect()) == 2 and len(request[POPULATION].cover.regions) <= 2
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200
    with pytest.raises(SchemaError, match="cells of 1000.0 m"):
        store.read({replace(POPULATION, resolution_m=500): request[POPULATION]})


@pytest.mark.parametrize("count", [0, 5, 2000])
def test_extent_contains_all_places_with_limited_bounding_boxes(spark, count):
    lookups = make_random_places(spark, count).withColumn("day", lit(date(1970, 1, 3)))
    extent = Extent.of(lookups)
    covered_df = lookups.toDF("longitude", "latitude", "day").filter(
        extent.holds_pixel(margin=0)
    )
    assert covered_df.count() == count + 2 and len(extent.boxes) == min(
        count + 2, MAX_BOXES
    )
    assert extent.first_day == extent.last_day == 2


def test_prefilter_skips_raw_scenes_between_distant_places(spark, tmp_path):
    scenes = [(x, y) for x in (-120.0, 0.0, 120.0) for y in (-50.0, 0.0, 50.0)]
    for x, y in scenes:
        add_files(
            tmp_path,
            population_pixels=[make_pixel(POPULATION, "2020-01-01", "1", x=x, y=y)],
        )
    lookups = [(*scenes[i], YEAR[0]) for i in (0, 2, 8)]
    lookups = create_small_df(spark, lookups, "x double, y double, day date")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = prefilter_pixels(
            lookups, Inputs(spark, str(tmp_path)).imagery([POPULATION])
        )
        assert len(filtered_df.collect()) == 3
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3
