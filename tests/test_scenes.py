"""Test pixel store and study feature updates when raw imagery files are added, changed or deleted."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerocohort.plans.imagery import store_imagery
from aerocohort.plans.stages import StudyPipeline, follow_features, satellite_features
from aerocohort.settings import AOD, DEFAULTS, POPULATION
from aerocohort.sources.files import SharedPath
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.pixel_store import PixelStore
from tests.builders import (
    add_files,
    make_arrow_table,
    make_dataframe,
    make_pixel,
    reading,
)
from tests.comparison import assert_same_rows

SETTINGS = replace(DEFAULTS.with_split(window_count=1), collections=(AOD,))


class SceneStoreHarness:
    """Test harness for a raw AOD table and a pixel store that ingests it incrementally."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.raw = base_dir / "raw scenes"
        self.stored = base_dir / "the store" / AOD.name
        self.inputs = Inputs(spark, str(self.raw))
        self.store = PixelStore(spark, str(self.stored.parent))

    def deliver(
        self, *values: str | None, day: str = "2023-03-01", x: float = 10.0
    ) -> None:
        add_files(
            self.raw, aod_pixels=[make_pixel(AOD, day, value, x=x) for value in values]
        )

    def follow(self, collection=AOD) -> int:
        return self.store.follow(self.inputs, [collection])[collection]

    def values(self) -> str:
        pixels_df = self.store.spark.read.parquet(str(self.stored)).select(*AOD.bands)
        return "".join(sorted(value for (value,) in pixels_df.collect()))

    def files(self, year: str = "*") -> dict[Path, int]:
        data_files = self.stored.glob(f"*/year={year}/*.parquet")
        return {file: file.stat().st_mtime_ns for file in data_files}

    def spoil(self) -> None:
        """Corrupt raw files so reads fail, preserving size and mtime so listings see no change."""
        for file in self.raw.glob("aod_pixels.parquet/*"):
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.fixture
def scenes(spark, tmp_path):
    harness = SceneStoreHarness(spark, tmp_path)
    harness.deliver("1", "1", None)
    assert harness.follow() == 1
    return harness


def test_appends_new_scenes_without_reading_or_rewriting_existing_ones(
    scenes, count_scratch
):
    initial_files = scenes.files()
    version = scenes.store.version([AOD])
    scenes.spoil()
    assert scenes.follow() == 0 and scenes.store.version([AOD]) == version
    scenes.deliver("1", "2")
    scenes.deliver("3", day="2021-01-01", x=-100.0)
    scenes.deliver(None)
    assert scenes.follow() == 3 and scenes.values() == "11123"
    assert (
        initial_files.items() < scenes.files().items()
        and scenes.store.version([AOD]) != version
    )
    assert scenes.follow() == 0 and count_scratch() == 0


def test_non_append_changes_trigger_full_refresh(spark, scenes):
    scenes.deliver("2")
    reprocessed_file = scenes.raw / "aod_pixels.parquet" / "0.parquet"
    pq.write_table(
        make_arrow_table("aod_pixels", [make_pixel(AOD, "2023-03-01", "7")]),
        reprocessed_file,
    )
    assert scenes.follow() == 2 and scenes.values() == "27"
    reprocessed_file.unlink()
    assert scenes.follow() == 1 and scenes.values() == "2"
    scenes.store.write(
        {AOD: make_dataframe(spark, "aod_pixels", [make_pixel(AOD, "2023-03-01", "9")])}
    )
    assert scenes.follow() == 1 and scenes.values() == "2"
    assert scenes.follow(replace(AOD, resolution_m=500)) == 1 and scenes.values() == "2"


def test_catalog_view_is_ingested_in_full(spark, scenes):
    raw_path = scenes.inputs.path("aod_pixels")
    spark.sql("CREATE SCHEMA scene_views")
    spark.sql(
        f"CREATE VIEW scene_views.aod_pixels AS SELECT DISTINCT * FROM parquet.`{raw_path}`"
    )
    scenes.store.follow(Inputs(spark, "catalog:scene_views"), [AOD])
    assert scenes.values() == "1"


def test_interrupted_ingestion_recovers_without_duplicates(scenes, monkeypatch):
    scenes.deliver("2")
    original_move = SharedPath.move_to

    def fail_before_manifest_move(source: SharedPath, path: str) -> None:
        if path.endswith(".scenes"):
            raise OSError("stopped")
        original_move(source, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "move_to", fail_before_manifest_move)
        scenes.follow()
    assert scenes.follow() == 0 and scenes.values() == "112"


def test_compacts_only_partitions_exceeding_max_files(spark, scenes):
    for value, x in (("2", 10.3), ("3", 10.1)):
        scenes.deliver(value, x=x)
        scenes.deliver("8", day="2022-03-01")
        scenes.follow()
    files_2022 = scenes.files("2022")
    version = scenes.store.version([AOD])
    assert len(files_2022) == 2 and len(scenes.files("2023")) == 3
    scenes.spoil()
    sizes_df = store_imagery(
        spark, str(scenes.raw), SETTINGS, scenes.store.folder, max_files=2
    )
    assert_same_rows(sizes_df, [("aod", 2022, 2, 1), ("aod", 2023, 4, 1)])
    (compacted_file,) = scenes.files("2023")
    assert pq.ParquetFile(compacted_file).read()[AOD.bands[0]].to_pylist() == list(
        "1132"
    )
    assert scenes.files("2022") == files_2022 and scenes.store.version([AOD]) == version
    assert scenes.store.compact([AOD], max_files=2) == {AOD: 0}


def test_incremental_features_match_full_recompute_as_windows_shift_and_imagery_arrives(
    spark, tmp_path
):
    settings = replace(SETTINGS, collections=(AOD, POPULATION))
    output = str(tmp_path / "study")
    batches = [
        ({"2023-03-01": 10.0, "2023-09-01": 11.0}, [], ["100"]),
        (
            {"2023-03-02": 10.0, "2023-10-05": 10.0},
            ["2023-03-02", "2023-09-02"],
            ["masked", "300"],
        ),
    ]
    for batch_index, (longitude_by_day, aod_days, populations) in enumerate(batches):
        input_dir = add_files(
            tmp_path / "data",
            readings=[
                reading(10 * batch_index + n, f"{day}T12:00:00Z", x=x)
                for n, (day, x) in enumerate(longitude_by_day.items())
            ],
            aod_pixels=[
                make_pixel(AOD, day, day[6], x=x)
                for day in aod_days
                for x in (10.0, 11.0)
            ],
            population_pixels=[
                make_pixel(POPULATION, "2015-01-01", count) for count in populations
            ],
        )
        incremental_df = follow_features(spark, input_dir, settings, output=output)
        assert_same_rows(incremental_df, satellite_features(spark, input_dir, settings))
    assert_same_rows(
        incremental_df, [(10.0, 20.0, 3.0, 200.0), (11.0, 20.0, 9.0, None)]
    )


@pytest.mark.parametrize("stored", [False, True])
def test_study_recomputes_features_when_new_imagery_arrives(
    spark, scenes, output, stored
):
    days = ("2023-03-01", "2023-09-01")
    add_files(
        scenes.raw,
        readings=[reading(n, f"{day}T12:00:00Z") for n, day in enumerate(days)],
    )
    pixel_store = scenes.store.folder if stored else None
    study = StudyPipeline(
        spark, str(scenes.raw), SETTINGS, output, pixel_store=pixel_store
    )
    assert study.run() == ["windows", "cohorts", "features"] and study.run() == []
    scenes.deliver("7", day="2023-03-02")
    scenes.follow()
    assert study.run() == ["features"]
    assert_same_rows(study.features.read().select("optical_depth_047_mean"), [(3.0,)])
