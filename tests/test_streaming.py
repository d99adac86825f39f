"""Tests for the streaming tables, restarting from the checkpoint before each input batch."""

import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerocohort.operators.windows import TimeWindow
from aerocohort.plans.live import stream_clean_readings
from aerocohort.settings import AOD
from aerocohort.sources.stored import BatchTable
from aerocohort.streaming.messages import CleanReadings, HourlyMeans, ReportingSessions
from aerocohort.streaming.readings import CohortRouting, PixelMatches, SlidingAlerts
from tests.builders import (
    TABLE_SCHEMAS,
    make_arrow_table,
    format_iso_timestamp,
    make_message,
    make_pixel,
    reading,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes new source files, processes them and collects the output."""
    file_ids = count()

    def write_and_process(job, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                path = tmp_path / name / f"{next(file_ids)}.parquet"
                pq.write_table(make_arrow_table(name, rows), path)
            streams.append(
                spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
                    str(tmp_path / name)
                )
            )
        job.catch_up(*streams, state_partitions=2)
        return collect_rows(job.read())

    return write_and_process


def test_late_duplicates_are_dropped_and_invalid_messages_are_quarantined(
    spark, output, deliver
):
    job = CleanReadings(spark, output)
    initial_messages = [make_message(1), make_message(2, payload="")]
    deliver(job, reading_feed=initial_messages)
    rows = deliver(
        job,
        reading_feed=[
            *initial_messages,
            make_message(3),
            make_message(3),
            make_message(4, value=-1),
        ],
    )
    assert sorted(row[0] for row in rows) == [1, 3]
    assert collect_rows(job.quarantine.read().select("message_id", "status")) == [
        (2, "malformed")
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_messages_are_counted_and_stored_separately(spark, output, deliver):
    job = HourlyMeans(spark, output)
    hour = datetime(2024, 6, 9, 12)
    late_message = make_message(1, received="2024-06-11T12:00:01", value=99)
    assert deliver(job, reading_feed=[late_message]) == [
        ("Mill", hour, 0, 1, None, None)
    ]
    on_time_messages = [
        make_message(2, received="2024-06-11T12:00:00", value=10),
        make_message(3, value=20),
    ]
    assert deliver(job, reading_feed=[late_message, *on_time_messages]) == [
        ("Mill", hour, 2, 1, 15.0, 20.0)
    ]
    assert collect_rows(job.late.read().select("message_id")) == [(1,)]


def test_late_message_merges_two_sessions(spark, output, deliver):
    job = ReportingSessions(spark, output)
    start, midpoint, end = (datetime(2024, 6, 9, hour) for hour in (1, 4, 7))
    separate_sessions = deliver(
        job,
        reading_feed=[
            make_message(1, utc=format_iso_timestamp(start)),
            make_message(2, utc=format_iso_timestamp(end)),
        ],
    )
    assert_same_rows(
        separate_sessions,
        [("Mill", start, start, 1, None), ("Mill", end, end, 1, 6 * 3600)],
    )
    merged_sessions = deliver(
        job, reading_feed=[make_message(3, utc=format_iso_timestamp(midpoint))]
    )
    assert merged_sessions == [("Mill", start, end, 3, None)]


def test_late_reading_retracts_alerts(spark, output, deliver):
    job = SlidingAlerts(spark, output)
    assert len(deliver(job, readings=[reading(i, value=36.0) for i in range(12)])) == 4
    assert deliver(job, readings=[reading(12, value=0.0)]) == []


def test_batch_cleans_up_scratch_tables(spark, output, deliver, count_scratch):
    pixels = [make_pixel(AOD, "2023-04-05T10:00", "100")]
    assert deliver(
        PixelMatches(spark, output), readings=[reading(1)], aod_pixels=pixels
    )
    assert count_scratch() == 0


def test_matches_are_independent_of_stream_arrival_order(spark, output, deliver):
    job = PixelMatches(spark, output)
    same_day_pixel = make_pixel(AOD, "2023-04-05", "100")
    next_day_pixel = make_pixel(AOD, "2023-04-06T23:59", "400")
    assert deliver(job, readings=[reading(1)], aod_pixels=[]) == []
    assert deliver(job, readings=[], aod_pixels=[same_day_pixel]) == [
        (1, 12.0, 1, 100.0)
    ]
    rows = deliver(
        job,
        readings=[reading(1), reading(2)],
        aod_pixels=[same_day_pixel, next_day_pixel],
    )
    assert_same_rows(rows, [(1, 12.0, 3, 200.0), (2, 12.0, 3, 200.0)])


def test_batch_retry_after_partial_write_is_idempotent(
    spark, output, deliver, monkeypatch
):
    day = datetime(2023, 4, 5).date()
    windows = [TimeWindow("pm25", 0, "training", day, day + timedelta(days=1))]
    original_add = BatchTable.add

    def add_then_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "add", add_then_fail)
        deliver(
            CohortRouting(spark, output, windows), readings=[reading(1), reading(2)]
        )
    job = CohortRouting(spark, output, windows)
    ((*_, row_count, _, _, _),) = deliver(job, readings=[reading(2), reading(3)])
    assert row_count == 3
    assert_same_rows(job.routed.read().select("unique_id"), [(1,), (2,), (3,)])
    assert list(
        Path(output).glob("routed/*/train_validation_set=0/cohort_type=training")
    )


@pytest.mark.parametrize("files", [1, 5])
def test_failed_backfill_resumes_from_checkpoint(
    spark, tmp_path, output, monkeypatch, files
):
    feed_dir = tmp_path / "reading_feed.parquet"
    feed_dir.mkdir()
    messages = [make_message(i % 20) for i in range(25)]
    for i in range(files):
        # The first file has by far the latest mtime, and Hadoop would treat its name as a pattern.
        path = feed_dir / f"load {i} (a+b).parquet"
        pq.write_table(make_arrow_table("reading_feed", messages[i::files]), path)
        os.utime(path, (0, 1e9 - i * 1e7))
    original_add, batch_ids = BatchTable.add, set()

    def add_then_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        if batch_id == 1 and table.path.endswith("quarantine"):
            raise ConnectionError("stopped on purpose")
        batch_ids.add(batch_id)

    monkeypatch.setattr(BatchTable, "add", add_then_fail)
    with pytest.raises(Exception, match="stopped on purpose"):
        stream_clean_readings(spark, str(tmp_path), output=output)
    clean_df = stream_clean_readings(spark, str(tmp_path), output=output)
    assert_same_rows(clean_df.select("message_id"), [(i,) for i in range(20)])
    assert batch_ids == {0, 1, 2}


def test_match_batch_does_not_read_or_rewrite_unaffected_days(spark, output, deliver):
    job = PixelMatches(spark, output)
    deliver(
        job, readings=[reading(1)], aod_pixels=[make_pixel(AOD, "2023-04-05", "100")]
    )
    first_batch_files = list(Path(output).glob("*/batch=0/month=202304/*.parquet"))
    for file in first_batch_files:
        file.write_text("made unreadable on purpose")
    readings = [reading(2, "2023-07-01T00:00:00Z")]
    pixels = [make_pixel(AOD, "2023-07-02", "5")]
    matches = deliver(job, readings=readings, aod_pixels=pixels)
    assert_same_rows(matches, [(1, 12.0, 1, 100.0), (2, 12.0, 1, 5.0)])
    assert (
        first_batch_files
        and spark.read.parquet(f"{output}/matches/batch=1").count() == 1
    )


def test_batch_rewrites_only_changed_sessions(spark, output, deliver):
    job = ReportingSessions(spark, output)
    deliver(
        job,
        reading_feed=[
            make_message(day, utc=format_iso_timestamp(datetime(2024, 6, day)))
            for day in (1, 3, 5)
        ],
    )
    new_messages = [
        make_message(10 + day, utc=format_iso_timestamp(datetime(2024, 6, day)))
        for day in (1, 5)
    ]
    assert sorted(row[3] for row in deliver(job, reading_feed=new_messages)) == [
        1,
        2,
        2,
    ]
    assert spark.read.parquet(f"{output}/sessions/batch=1").count() == 2
