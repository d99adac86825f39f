import calendar
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from aerocohort.operators.windows import assign_windows, find_windows
from aerocohort.settings import SplitSettings
from aerocohort.sources.workspace import create_small_df
from tests.builders import make_dataframe, reading
from tests.comparison import collect_rows


def build_windows(spark, timestamps, **split_options):
    readings_df = make_dataframe(
        spark,
        "readings",
        [reading(i, timestamp) for i, timestamp in enumerate(timestamps)],
    )
    return find_windows(readings_df, SplitSettings(**split_options))


def add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_month_offsets_clamp_to_month_end_and_skipped_windows_are_logged(spark, caplog):
    windows = build_windows(spark, ["2022-03-01T09:00:00Z", "2023-05-31T09:00:00Z"])
    assert [window.label for window in windows] == [
        "0_2022-03-01_2023-02-28",
        "0_2023-02-28_2023-05-28",
    ]
    assert "Skipped pm25 window 1: it would start on 2022-02-28" in caplog.text
    assert "Skipped pm25 window 2" in caplog.text


def test_as_of_cutoff_includes_midnight_and_excludes_later_readings(spark):
    earlier_timestamps = ["2020-01-01T00:00:00Z", "2024-05-20T00:00:00Z"]
    at_midnight = build_windows(
        spark, [*earlier_timestamps, "2024-06-01T00:00:00.000Z"], window_count=1
    )
    after_midnight = build_windows(
        spark, [*earlier_timestamps, "2024-06-01T00:00:00.001Z"], window_count=1
    )
    assert at_midnight[1].end_date == date(2024, 6, 1)
    assert after_midnight[1].end_date == date(2024, 5, 20)


def test_date_range_uses_only_exact_pollutant_matches(spark, caplog):
    readings_df = make_dataframe(
        spark, "readings", [reading(1, parameter="pm25_raw"), reading(2, "never")]
    )
    assert find_windows(readings_df, SplitSettings()) == []
    assert "No pm25 reading is dated by 2024-06-01" in caplog.text


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    last=st.dates(date(2023, 1, 1), date(2024, 5, 31)),
    history_days=st.integers(0, 900),
    window_months=st.integers(1, 12),
    sampled_months=st.integers(1, 4),
)
def test_each_day_before_split_end_is_assigned_to_one_cohort_per_split(
    spark, last, history_days, window_months, sampled_months
):
    days = [last - timedelta(days=offset) for offset in range(history_days + 1)]
    timestamps = [f"{days[-1]}T23:59:59Z", f"{last}T00:00:00Z"]
    windows = build_windows(
        spark, timestamps, window_months=window_months, sampled_months=sampled_months
    )
    validation_starts = [
        add_months(last, -(i * window_months + sampled_months)) for i in range(3)
    ]
    expected = [
        (day, split_index, "training" if day < start else "validation")
        for split_index, start in enumerate(validation_starts)
        for day in days
        if start >= days[-1] and day < add_months(start, sampled_months)
    ]
    assigned_df = assign_windows(create_small_df(spark, zip(days), "day date"), windows)
    assert sorted(collect_rows(assigned_df)) == sorted(expected)
