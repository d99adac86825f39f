from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, count_distinct, lit, raise_error

from aerocohort.operators.feed import parse_messages
from aerocohort.plans.stages import StudyPipeline, satellite_features
from aerocohort.plans.upkeep import (
    ReadingArchive,
    IncrementalPlaceMeans,
    archive_by_year,
    cohort_refresh,
    feed_ingest,
    satellite_features_incremental,
)
from aerocohort.settings import AOD, DEFAULTS
from aerocohort.sources.files import SharedPath
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, create_small_df
from tests.builders import add_files, make_dataframe, make_message, make_pixel, reading
from tests.comparison import assert_same_rows, collect_rows


def test_payload_must_be_a_single_strict_json_object(spark):
    # These payloads are intentionally corrupted.
    date_field = '"date":{"utc":"2024-06-01T00:00:00Z"}'
    status_by_payload = {
        f'{{{date_field},"value":1,"end":[2]}}': "sound",
        f'{{{date_field},"value":0,"value":1}}': "sound",
        f'{{{date_field},"value":"NaN"}}': "bad_value",
        f'{{{date_field},"extra":{{"value":1}}}}': "bad_value",
        '{"value":1}': "bad_date",
        f'{{{date_field},"value":NaN}}': "malformed",
        f'{{{date_field},"value":1,}}': "malformed",
        f"{{{date_field},'value':1}}": "malformed",
        f'{{{date_field},"value":1}}}}': "malformed",
        f'{{{date_field},"value":1}}]': "malformed",
        f'{{{date_field},"value":1}},{{}}': "malformed",
        f'{{{date_field},"value":1}},{{"end":"1"}}]': "malformed",
    }
    messages = [
        make_message(i, payload=payload) for i, payload in enumerate(status_by_payload)
    ]
    parsed_df = parse_messages(make_dataframe(spark, "reading_feed", messages))
    assert_same_rows(
        parsed_df.select("message_id", "status"), enumerate(status_by_payload.values())
    )


def test_reingestion_adds_only_new_messages(spark, tables, output):
    initial_messages = [
        make_message(1),
        make_message(1),
        make_message(2, payload="<html>"),
    ]
    feed_ingest(spark, tables(reading_feed=initial_messages), output)
    stored_df = feed_ingest(
        spark, tables(reading_feed=[*initial_messages, make_message(3)]), output
    )
    assert_same_rows(stored_df.select("message_id"), [(1,), (2,), (3,)])
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert collect_rows(quarantine_df.select("status", "payload")) == [
        ("malformed", "<html>")
    ]


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_archive_merge_is_independent_of_load_order(spark, output, order):
    loads = {
        "a": [
            make_message(9, 1, "2024-06-02", value=1.0),
            make_message(5, 3, "2024-06-20", value=2.0),
        ],
        "b": [
            make_message(7, 1, "2024-06-20", value=3.0, location=None),
            make_message(6, 3, "2024-06-20", value=4.0),
            make_message(8, 2, "2024-06-21", value="broken"),
        ],
    }
    archive = ReadingArchive(spark, output)
    archive.open(
        make_dataframe(spark, "readings", [reading(1), reading(2), reading(2)])
    )
    for name in order:
        archive.merge(make_dataframe(spark, "reading_feed", loads[name]))
    assert_same_rows(
        archive.table.read().select(
            "unique_id", "origin", "message_id", "location", "value"
        ),
        [
            (1, "updated", 7, None, 3.0),
            (2, "archive", None, "Mill", 12.0),
            (3, "inserted", 6, "Mill", 4.0),
        ],
    )


def test_failed_merge_leaves_archive_readable(spark, output):
    archive = ReadingArchive(spark, output)
    archive.open(make_dataframe(spark, "readings", [reading(1)]))
    load_df = materialise(
        make_dataframe(spark, "reading_feed", [make_message(1, value=3.0)])
    )
    with pytest.raises(PySparkException, match="lost"):
        archive.merge(
            load_df.withColumn("payload", raise_error(lit("lost")).cast("string"))
        )
    assert collect_rows(ReadingArchive(spark, output).readings().select("value")) == [
        (12.0,)
    ]


def test_refresh_reports_changes_and_is_idempotent(spark, tables, output):
    timestamps = ["2023-01-01T00:00:00Z"] * 3 + [
        "2024-03-01T00:00:00Z",
        "2024-05-31T00:00:00Z",
    ]
    input_dir = tables(
        readings=[reading(i, timestamp) for i, timestamp in enumerate(timestamps)],
        reading_feed=[
            make_message(1, 0, utc=timestamps[0], value=13.0),
            make_message(2, 1, utc=timestamps[0], value=-999.0),
            make_message(3, 9, utc="2024-06-09T00:00:00Z"),
        ],
    )
    settings = DEFAULTS.with_split(window_count=1)
    report_columns = ["cohort_type", "added", "removed", "changed", "unchanged"]
    first_report_df = cohort_refresh(spark, input_dir, settings, output=output)
    assert_same_rows(
        first_report_df.select(report_columns),
        [("training", 1, 1, 1, 1), ("validation", 1, 1, 0, 0)],
    )
    second_report_df = cohort_refresh(spark, input_dir, settings, output=output).filter(
        "old_cohort = new_cohort"
    )
    assert_same_rows(
        second_report_df.select(report_columns),
        [("training", 0, 0, 0, 3), ("validation", 0, 0, 0, 1)],
    )


def test_incremental_means_skip_already_processed_loads(spark, output):
    cohort_rows = [(10.0, 20.0, date(2023, 1, 1))] * 2
    cohorts_df = create_small_df(spark, cohort_rows, "x double, y double, day date")
    early_df = make_dataframe(
        spark, "aod_pixels", [make_pixel(AOD, "2023-01-01", "100")]
    )
    late_df = make_dataframe(
        spark, "aod_pixels", [make_pixel(AOD, "2023-01-02", "400")] * 2
    )
    unreadable_df = early_df.withColumn(
        "time", raise_error(lit("read again")).cast("bigint")
    )
    means = IncrementalPlaceMeans(spark, output)
    means.open(cohorts_df)
    means.add("early", early_df)
    restarted_means = IncrementalPlaceMeans(spark, output)
    restarted_means.add("early", unreadable_df)
    restarted_means.add("late", late_df)
    assert collect_rows(restarted_means.read().drop("latest_time")) == [
        (10.0, 20.0, 6, 300.0)
    ]


def test_backfill_overwrites_only_the_target_year_partition(spark, tables, output):
    old_readings = [reading(1, "2022-12-31T23:59:59Z"), reading(2), reading(3, "junk")]
    archive_by_year(spark, tables(readings=old_readings), (), output)
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).glob("*/year=2022/*")
    }
    new_readings = [
        reading(4),
        reading(5),
        reading(5),
        reading(6, "2023-02-30T00:00:00Z"),
    ]
    counts_df = archive_by_year(spark, tables(readings=new_readings), (2023,), output)
    assert_same_rows(
        counts_df.select("year", "reading_count"), [(2022, 1), (2023, 2), (None, 1)]
    )
    assert mtimes and mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert (
        spark.read.parquet(
            f"{output}/archive_by_year", recursiveFileLookup=True
        ).count()
        == 4
    )


def test_imagery_load_time_bounds_are_pushed_down(spark, tiny_dir, monkeypatch, capsys):
    original_add = IncrementalPlaceMeans.add

    def explain_then_add(means, name, pixels_df):
        pixels_df.explain("formatted")
        original_add(means, name, pixels_df)

    monkeypatch.setattr(IncrementalPlaceMeans, "add", explain_then_add)
    satellite_features_incremental(spark, tiny_dir, load_ends=[date(2023, 1, 1)])
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "LessThan(time,1672531200000)" in pushed_filters[0]
    assert "GreaterThanOrEqual(time,1672531200000)" in pushed_filters[-1]


def test_merge_rewrites_only_affected_month_partitions(spark, output):
    archive = ReadingArchive(spark, output)
    archive.open(
        make_dataframe(
            spark, "readings", [reading(1), reading(2, "2022-01-01T00:00:00Z")]
        )
    )
    unaffected_files = set(Path(output).glob("archive/month=202201/*"))
    archive.merge(make_dataframe(spark, "reading_feed", [make_message(1, 1)]))
    assert unaffected_files and unaffected_files == set(
        Path(output).glob("archive/month=202201/*")
    )
    stored_df = spark.read.parquet(f"{output}/archive").select("unique_id", "month")
    assert_same_rows(stored_df, [(1, 202406), (2, 202201)])


def test_large_merge_does_not_fragment_month_partitions(
    spark, output, monkeypatch, count_scratch
):
    monkeypatch.setattr("aerocohort.operators.joins.BROADCAST_BYTES", 0)
    timestamps = [f"2023-0{1 + i % 3}-05T00:00:00Z" for i in range(90)]
    archive = ReadingArchive(spark, output)
    archive.open(make_dataframe(spark, "readings", map(reading, range(90), timestamps)))
    archive.merge(
        make_dataframe(
            spark, "reading_feed", [make_message(i, i) for i in (0, 1, 3, 200)]
        )
    )
    by_month = spark.read.parquet(f"{output}/archive").groupBy("month")
    counts_df = by_month.agg(count("*"), count_distinct("_metadata.file_path"))
    assert_same_rows(
        counts_df, [(202301, 28, 1), (202302, 29, 1), (202303, 30, 1), (202406, 4, 1)]
    )
    assert count_scratch() == 0


@pytest.mark.parametrize(
    ("owner", "step"), [(StoredTable, "draft"), (SharedPath, "move_to")]
)
def test_refresh_is_atomic_and_durable(spark, tables, output, monkeypatch, owner, step):
    input_dir = tables(
        readings=[reading(1), reading(2, "2024-05-31T00:00:00Z")],
        reading_feed=[
            make_message(1, 1, utc="2023-04-05T06:00:00Z", value=99.0),
            make_message(2, 3),
        ],
    )
    pipeline = StudyPipeline(
        spark,
        input_dir,
        DEFAULTS.with_split(window_count=1).with_bands(AOD.bands),
        output,
    )
    pipeline.run()
    original_method, calls = getattr(owner, step), []

    def fail_after_third_call(*args):
        calls.append(original_method(*args))
        if len(calls) == 3:
            raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, fail_after_third_call)
        pipeline.refresh(date(2024, 7, 1))
    first_reading_df = (
        pipeline.cohorts.read()
        .filter("unique_id = 1")
        .join(pipeline.windows.read(), "cohort")
    )
    assert collect_rows(first_reading_df.select("value")) == [
        (12.0 if step == "draft" else 99.0,)
    ]
    pipeline.refresh(date(2024, 7, 1))
    assert pipeline.run() == ["features"]
    assert collect_rows(
        pipeline.features.read().filter("unique_id = 1").select("value")
    ) == [(99.0,)]


def test_new_imagery_is_counted_once_regardless_of_load_boundaries(
    spark, tmp_path, output, monkeypatch
):
    readings = [reading(1, "2024-01-05T00:00:00Z"), reading(2, "2024-05-31T00:00:00Z")]
    input_dir = add_files(
        tmp_path, readings=readings, aod_pixels=[make_pixel(AOD, "2024-01-05", "100")]
    )
    satellite_features_incremental(spark, input_dir, load_ends=[], output=output)
    add_files(tmp_path, aod_pixels=[make_pixel(AOD, "2024-01-06", "300")])
    original_add = IncrementalPlaceMeans.add
    files_read = set()

    def record_files_then_add(means, name, pixels_df):
        files_read.update(Path(file).name for file in pixels_df.inputFiles())
        original_add(means, name, pixels_df)

    monkeypatch.setattr(IncrementalPlaceMeans, "add", record_files_then_add)
    for load_ends in ([date(2024, 1, 6)], [date(2024, 3, 1)]):
        incremental_df = satellite_features_incremental(
            spark, input_dir, load_ends=load_ends, output=output
        )
        assert collect_rows(incremental_df.drop("latest_time")) == [
            (10.0, 20.0, 2, 200.0)
        ]
    assert files_read == {"1.parquet"}
    full_recompute_df = satellite_features(
        spark, input_dir, DEFAULTS.with_bands(AOD.bands)
    )
    assert collect_rows(full_recompute_df) == [(10.0, 20.0, 200.0)]


def test_archive_open_shuffles_readings_once(spark, output, monkeypatch, capsys):
    original_replace = StoredTable.replace

    def explain_then_replace(table, df):
        df.explain()
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", explain_then_replace)
    archive = ReadingArchive(spark, output)
    archive.open(
        make_dataframe(
            spark, "readings", 2 * [reading(1), reading(2, None, location=None)]
        )
    )
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        archive.table.read().select("unique_id", "month"), [(1, 202304), (2, 0)]
    )
