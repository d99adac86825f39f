import logging
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerocohort.operators.cleaning import filter_date_range
from aerocohort.plans.archives import (
    cohort_version_audit,
    follow_archive,
    store_cohort_version,
)
from aerocohort.plans.stages import (
    COHORT_COLUMNS,
    StudyPipeline,
    cohort_builder,
    read_cohorts,
    time_splitter,
)
from aerocohort.plans.upkeep import ReadingArchive, archive_by_year
from aerocohort.settings import AOD, DEFAULTS
from aerocohort.sources.archive import MonthlyArchive
from aerocohort.sources.catalog import CatalogTable
from aerocohort.sources.files import SharedPath
from aerocohort.sources.inputs import Inputs, ReadingSource
from aerocohort.sources.schemas import SCHEMAS
from aerocohort.sources.stored import StoredTable
from tests.builders import add_files, make_dataframe, make_message, reading
from tests.comparison import assert_same_rows, collect_rows

SINGLE_SPLIT_SETTINGS = DEFAULTS.with_split(window_count=1).with_bands(AOD.bands)


def make_reading_on_day(unique_id: int, day: str, **fields) -> dict:
    return reading(unique_id, f"{day}T12:00:00Z", **fields)


# Training runs from 2023-01-10 up to 2023-03-15, and validation up to 2023-06-15.
INITIAL_BATCH = [
    make_reading_on_day(1, "2023-01-10"),
    make_reading_on_day(2, "2023-04-01"),
    make_reading_on_day(3, "2023-06-15"),
    make_reading_on_day(4, "2022-11-20", parameter="pm25_raw"),
    make_reading_on_day(5, "2021-01-01", parameter="no2"),
    reading(6, "junk"),
]


class ArchiveHarness:
    """Test harness for an archive and the cohorts incrementally updated from it."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.archive = base_dir / "the archive"
        self.study = base_dir / "study"

    def deliver(self, *readings: dict) -> None:
        archive = MonthlyArchive(self.spark, str(self.archive))
        archive.deliver(make_dataframe(self.spark, "readings", readings))

    def update(self) -> dict[str, tuple]:
        """Run an incremental update and return the total, added and removed rows per cohort."""
        rows = follow_archive(
            self.spark, str(self.archive), SINGLE_SPLIT_SETTINGS, str(self.study)
        ).collect()
        return {row.cohort: (row.row_count, row.added, row.removed) for row in rows}

    def members(self) -> list[tuple]:
        cohorts_df = self.spark.read.parquet(str(self.study / "cohorts"))
        return sorted(collect_rows(cohorts_df.select("unique_id", "cohort_type")))

    def spoil(self, *intact_partitions: str) -> None:
        """Corrupt files so reads fail, preserving size and mtime so listings look unchanged."""
        for file in self.archive.glob("*/*/*.parquet"):
            if not str(file.parent).endswith(intact_partitions):
                file_stat = file.stat()
                file.write_bytes(bytes(file_stat.st_size))
                os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.fixture
def following(spark, tmp_path):
    harness = ArchiveHarness(spark, tmp_path)
    harness.deliver(*INITIAL_BATCH)
    labels = "0_2023-01-10_2023-03-15", "0_2023-03-15_2023-06-15"
    assert harness.update() == dict.fromkeys(labels, (1, 1, 0))
    return harness


def test_update_skips_processed_files_when_windows_are_unchanged(following, caplog):
    caplog.set_level(logging.INFO, "aerocohort")
    cohort_mtimes = {
        file: file.stat().st_mtime_ns for file in following.study.glob("cohorts/part-*")
    }
    following.spoil()
    duplicates = [make_reading_on_day(7, "2023-02-01")] * 2
    following.deliver(
        make_reading_on_day(1, "2023-01-10"),
        make_reading_on_day(8, "2023-02-01", value=985.0),
        *duplicates,
    )
    assert sorted(following.update().values()) == [(1, 0, 0), (2, 1, 0)]
    assert following.members() == [(1, "training"), (2, "validation"), (7, "training")]
    assert "extreme: 3 rows left, 1 dropped" in caplog.text
    assert cohort_mtimes and cohort_mtimes == {
        file: file.stat().st_mtime_ns for file in cohort_mtimes
    }

    following.spoil()
    all_mtimes = {file: file.stat().st_mtime_ns for file in following.study.rglob("*")}
    assert sorted(following.update().values()) == [(1, 0, 0), (2, 0, 0)]
    assert all_mtimes == {
        file: file.stat().st_mtime_ns for file in following.study.rglob("*")
    }


def test_update_reads_only_newly_covered_months_when_windows_shift(following):
    following.spoil("year=2022/month=11", "year=2023/month=1", "year=2023/month=6")
    following.deliver(
        make_reading_on_day(7, "2023-07-20"),
        make_reading_on_day(8, "2022-11-01"),
        make_reading_on_day(9, "2023-05-01"),
    )
    assert following.update() == {
        "0_2022-11-01_2023-04-20": (4, 3, 0),
        "0_2023-04-20_2023-07-20": (2, 2, 1),
    }
    training = [(n, "training") for n in (1, 2, 4, 8)]
    assert following.members() == sorted(
        [*training, (3, "validation"), (9, "validation")]
    )


def test_date_range_is_computed_from_boundary_partitions_only(spark, tmp_path, tables):
    monthly_readings = [
        make_reading_on_day(month, f"2023-{month:02}-15") for month in range(1, 13)
    ]
    excluded_readings = [
        make_reading_on_day(20, "2022-06-01", parameter="no2"),
        make_reading_on_day(21, "2024-06-01"),
        make_reading_on_day(22, "2099-01-01"),
    ]
    harness = ArchiveHarness(spark, tmp_path)
    readings = [*monthly_readings, *excluded_readings, reading(23, "junk")]
    harness.deliver(*readings)
    input_dir = tables(readings=readings)
    source = MonthlyArchive(spark, str(harness.archive)).source
    for settings in (
        SINGLE_SPLIT_SETTINGS.for_pollutant("o3"),
        SINGLE_SPLIT_SETTINGS.with_split(as_of=date(2020, 1, 1)),
    ):
        assert time_splitter(spark, input_dir, settings, source).isEmpty()

    boundary_partitions = (
        "2022/month=6",
        "2024/month=6",
        *(f"2023/month={month}" for month in (1, 2, 11, 12)),
    )
    harness.spoil(*boundary_partitions)
    windows = [
        (0, "training", date(2023, 1, 15), date(2023, 9, 15)),
        (0, "validation", date(2023, 9, 15), date(2023, 12, 15)),
    ]
    assert_same_rows(
        time_splitter(spark, input_dir, SINGLE_SPLIT_SETTINGS, source), windows
    )
    assert_same_rows(time_splitter(spark, input_dir, SINGLE_SPLIT_SETTINGS), windows)
    assert StudyPipeline(spark, input_dir, SINGLE_SPLIT_SETTINGS, source=source).run(
        "windows"
    ) == ["windows"]

    spark.sql(
        f"""CREATE TABLE outer_months ({SCHEMAS["readings"]}, year int, month int) USING parquet
            PARTITIONED BY (year, month) LOCATION '{harness.archive}'"""
    )
    spark.catalog.recoverPartitions("outer_months")
    catalog_source = ReadingSource("default.outer_months", dated_by=source.dated_by)
    assert_same_rows(
        time_splitter(spark, input_dir, SINGLE_SPLIT_SETTINGS, catalog_source), windows
    )


def test_update_stores_cleaning_counts_per_batch(spark, following):
    invalid_readings = make_reading_on_day(
        8, "2023-02-01", value=985.0
    ), make_reading_on_day(9, "2023-02-01", x=None)
    following.deliver(make_reading_on_day(7, "2023-02-01"), *invalid_readings)
    following.update()
    counts_df = spark.read.parquet(str(following.study / "cleaning_counts"))
    assert_same_rows(
        counts_df.filter("rows_dropped > 0").select("batch", "step_name", "rows_left"),
        [(1, "extreme", 2), (1, "valid_point", 1)],
    )
    assert_same_rows(counts_df.groupBy("batch").min("rows_left"), [(0, 2), (1, 1)])


@pytest.mark.parametrize(
    ("owner", "step"), [(StoredTable, "draft"), (SharedPath, "move_to")]
)
def test_interrupted_update_does_not_lose_or_duplicate_rows(
    following, monkeypatch, owner, step
):
    following.deliver(make_reading_on_day(7, "2023-02-01"))
    original_method = getattr(owner, step)

    def call_then_fail(*args):
        original_method(*args)
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, call_then_fail)
        following.update()
    following.update()
    assert following.members() == [(1, "training"), (2, "validation"), (7, "training")]


def test_incremental_updates_can_start_before_windows_exist(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "aerocohort")
    harness = ArchiveHarness(spark, tmp_path)
    for batch in ([], INITIAL_BATCH[:1]):
        harness.deliver(*batch)
        assert harness.update() == {}
    harness.deliver(*INITIAL_BATCH[1:])
    harness.update()
    assert harness.members() == [(1, "training"), (2, "validation")]


def test_pipeline_ingests_new_files_and_rebuilds_when_a_file_changes(
    spark, tmp_path, output
):
    input_dir = add_files(tmp_path, readings=INITIAL_BATCH, aod_pixels=[])
    pipeline = StudyPipeline(spark, input_dir, SINGLE_SPLIT_SETTINGS, output)
    pipeline.run()
    add_files(
        tmp_path,
        readings=[
            make_reading_on_day(7, "2023-02-01", city=None),
            make_reading_on_day(2, "2023-04-01"),
        ],
    )
    assert pipeline.run() == ["cohorts", "features"]
    assert pipeline.features.read().count() == 3
    rebuilt_df = cohort_builder(spark, input_dir, SINGLE_SPLIT_SETTINGS)
    assert_same_rows(pipeline.cohorts.read().select(*COHORT_COLUMNS), rebuilt_df)

    second_file = tmp_path / "readings.parquet" / "1.parquet"
    pq.write_table(pq.read_table(second_file)[1:], second_file)
    assert pipeline.run("cohorts") == ["windows", "cohorts"]
    assert_same_rows(pipeline.cohorts.read().select("unique_id"), [(1,), (2,)])


def test_date_range_filter_prunes_partitions_in_every_layout(
    spark, tables, output, capsys
):
    input_dir = tables(readings=INITIAL_BATCH)
    monthly_archive = MonthlyArchive(spark, f"{output}/raw")
    monthly_archive.deliver(Inputs(spark, input_dir).readings())
    ReadingArchive(spark, output).open(Inputs(spark, input_dir).readings())
    archive_by_year(spark, input_dir, (), output)
    expected_partition_counts = {
        monthly_archive.source: 1,
        ReadingSource(f"{output}/archive", dated_by=("month",)): 1,
        ReadingSource(f"{output}/archive_by_year", dated_by=("year",)): 2,
    }
    for source, expected in expected_partition_counts.items():
        filtered_df = filter_date_range(
            source.readings(spark), date(2022, 12, 1), date(2023, 4, 1)
        )
        assert [row.unique_id for row in filtered_df.collect()] == [1]
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numPartitions").value() == expected
        filtered_df.explain("formatted")
        assert "PartitionFilters: [" in capsys.readouterr().out


def test_version_audit_does_not_shuffle(spark, tables, output, capsys):
    input_dir = tables(
        readings=[
            *INITIAL_BATCH,
            make_reading_on_day(7, "2023-02-01"),
            make_reading_on_day(8, "2023-02-02"),
            make_reading_on_day(9, "2023-02-03"),
        ],
        reading_feed=[
            make_message(1, 7, utc="2023-02-01T12:00:00Z", value=13.0),
            make_message(2, 8, utc="2023-02-02T12:00:00Z", value=-999.0),
            make_message(3, 9, utc="2023-02-03T12:00:00Z", location="Renamed"),
            make_message(4, 10, utc="2023-07-20T12:00:00Z"),
        ],
    )
    store_cohort_version(
        spark, input_dir, SINGLE_SPLIT_SETTINGS, name="spring", buckets=3, output=output
    )
    audit_df = cohort_version_audit(
        spark, input_dir, SINGLE_SPLIT_SETTINGS, "cohort_versions.spring", output=output
    )
    expected = [
        (2, "0_validation", "0_training", 12.0, 12.0, False),
        (3, None, "0_validation", None, 12.0, False),
        (7, "0_training", "0_training", 12.0, 13.0, True),
        (8, "0_training", None, 12.0, None, False),
    ]
    assert_same_rows(audit_df, expected)
    audit_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan and "SortMergeJoin" in plan and "Exchange" not in plan
    )

    old = "cohort_versions.spring"
    new = "cohort_versions.refreshed"
    swapped = [
        (n, new_cohort, old_cohort, new_value, old_value, changed)
        for n, old_cohort, new_cohort, old_value, new_value, changed in expected
    ]
    assert_same_rows(cohort_version_audit(spark, input_dir, old=new, new=old), swapped)
    assert cohort_version_audit(spark, input_dir, old=old, new=old).collect() == []


@pytest.mark.parametrize("zone", [UTC, None])
def test_version_audit_accepts_externally_written_parquet(spark, tables, output, zone):
    input_dir = tables(readings=INITIAL_BATCH)
    cohort_builder(spark, input_dir, SINGLE_SPLIT_SETTINGS, output)
    columns = {
        "unique_id": pa.array([1, 2], "int32"),
        "train_validation_set": [0, 0],
        "cohort_type": ["training", "validation"],
        "timestamp_utc": [
            datetime(2023, m, d, 12, tzinfo=zone) for m, d in ((1, 10), (4, 1))
        ],
        "value": [12, 14],
        "x": [10.0] * 2,
        "y": [20.0] * 2,
    }
    pq.write_to_dataset(
        pa.table(columns), f"{output}/theirs", partition_cols=["cohort_type"]
    )
    days_df = read_cohorts(spark, f"{output}/theirs").select("day")
    assert_same_rows(days_df, [(date(2023, 1, 10),), (date(2023, 4, 1),)])
    audit_df = cohort_version_audit(
        spark, input_dir, old=f"{output}/cohorts", new=f"{output}/theirs"
    )
    assert collect_rows(audit_df) == [
        (2, "0_validation", "0_validation", 12.0, 14.0, True)
    ]


def test_version_is_built_and_bucketed_in_one_shuffle(
    spark, tables, output, monkeypatch, capsys
):
    original_write = CatalogTable.write

    def explain_then_write(table, df, mode):
        df.repartition(table.buckets.count, table.buckets.column).explain()
        original_write(table, df, mode)

    monkeypatch.setattr(CatalogTable, "write", explain_then_write)
    readings = 2 * [
        reading(1, "2023-01-01T00:00:00Z"),
        reading(2, "2023-06-15T00:00:00Z"),
    ]
    assert (
        cohort_version_audit(spark, tables(readings=readings), output=output).collect()
        == []
    )
    plans = capsys.readouterr().out
    assert plans.count("Exchange hashpartitioning") == 2 and "attribution#" not in plans
    assert spark.table("cohort_versions.refreshed").count() == 1
