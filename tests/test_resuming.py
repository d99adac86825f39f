"""Test that each streaming job resumes from its checkpoint as input grows from 1 to 2 to 4 files."""

from pathlib import Path

import pytest

from aerocohort.plans import live
from aerocohort.settings import AOD, POPULATION
from tests.builders import add_files, make_message, make_pixel, reading
from tests.comparison import assert_same_rows

# Maps each job to the columns to check and the expected rows after n files have arrived. File k
# introduces the value 50 + 10 * k, so the mean over n files is 45 + 5 * n.
EXPECTED = {
    "stream_clean_readings": (
        "message_id value",
        lambda n: [(k, 50 + 10 * k) for k in range(n)],
    ),
    "stream_hourly_means": ("on_time mean_value", lambda n: [(n, 45 + 5 * n)]),
    "stream_latest_readings": ("message_id value", lambda n: [(n - 1, 40 + 10 * n)]),
    "stream_static_enrichment": (
        "message_id basic_demographic_characteristics_mean",
        lambda n: [(k, 7) for k in range(n)],
    ),
    "stream_reporting_sessions": ("location messages", lambda n: [("Mill", n)]),
    "stream_cohort_routing": (
        "cohort row_count mean_value",
        lambda n: [("0_2023-04-05_2023-06-01", 12 * n, 45 + 5 * n)],
    ),
    "stream_sliding_alerts": (
        "reading_count mean_value",
        lambda n: [(12 * n, 45 + 5 * n)] * 4,
    ),
    "stream_aod_matching": (
        "samples optical_depth_047_mean",
        lambda n: [(n, 45 + 5 * n)] * 12 * n,
    ),
    "stream_model_scoring": ("place_level prediction", lambda n: [(50, 50)] * n),
}


def deliver(input_dir: Path, file_index: int) -> None:
    """Add a file to each streaming source, duplicating the messages and readings of earlier files."""
    values = [50.0 + 10 * k for k in range(file_index + 1)]
    latest_reading = reading(
        900 + file_index, f"2023-09-0{file_index + 1}T00:00:00Z", value=-1.0
    )
    feed = [
        make_message(k, utc=f"2024-06-09T12:0{k}:00Z", value=v)
        for k, v in enumerate(values)
    ]
    add_files(
        input_dir,
        reading_feed=feed,
        readings=[
            latest_reading,
            *(reading(n, value=values[n // 12]) for n in range(12 * len(values))),
        ],
        aod_pixels=[make_pixel(AOD, "2023-04-05", str(values[-1]))],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_processes_new_files_exactly_once(spark, tmp_path, output, name):
    columns, expected = EXPECTED[name]
    empty_tables = {
        f"{kind}_pixels": []
        for kind in ("surface", "nightlight", "weather", "landcover")
    }
    input_dir = add_files(
        tmp_path,
        population_pixels=[make_pixel(POPULATION, "2020-01-01", "7")],
        **empty_tables,
    )
    for file_indices in ([0], [1], [2, 3]):
        for file_index in file_indices:
            deliver(tmp_path, file_index)
        result_df = getattr(live, name)(spark, input_dir, output=output)
        assert_same_rows(
            result_df.select(columns.split()), expected(file_indices[-1] + 1)
        )
    assert len(list(Path(output).glob("*/_checkpoint/commits/[0-9]*"))) >= 4


def test_micro_batches_clean_up_scratch_tables(spark, tmp_path, output, count_scratch):
    for file_index in range(2):
        deliver(tmp_path, file_index)
    live.stream_aod_matching(spark, str(tmp_path), output=output)
    assert len(list(Path(output).glob("*/_checkpoint/commits/[0-9]*"))) > 1
    assert count_scratch() == 0


def test_rejects_source_file_modified_after_processing(spark, tables, output):
    live.stream_latest_readings(spark, tables(reading_feed=[make_message(1)]), output)
    with pytest.raises(RuntimeError, match="changed after it was streamed"):
        live.stream_latest_readings(
            spark, tables(reading_feed=[make_message(1), make_message(2)]), output
        )
