"""Compare interpolation and trailing aggregates with brute-force results on a single hot key."""

import numpy as np
import pytest

from aerocohort.functions.instants import HOUR_MICROS
from aerocohort.operators.timelines import interpolate, compute_trailing_levels
from aerocohort.sources.workspace import create_small_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

MINUTE_MICROS = HOUR_MICROS // 60


def make_timestamped_rows(spark, minutes, values, timestamp_col):
    """Build a DataFrame with an index ``n``, a ``value`` and a timestamp from epoch minutes."""
    rows = zip(range(len(minutes)), minutes.tolist(), values.tolist())
    return create_small_df(
        spark, rows, "n bigint, minutes bigint, value double"
    ).selectExpr(
        "n",
        "'hot' AS location",
        f"timestamp_seconds(60 * minutes) AS {timestamp_col}",
        "value",
    )


def test_interpolation_requires_observations_within_tolerance_on_both_sides(
    spark, monkeypatch
):
    monkeypatch.setattr("aerocohort.operators.joins.PAIRS_PER_TASK", 8000)
    rng = np.random.default_rng(7)
    observed_minutes = np.sort(rng.choice(np.arange(-1440, 1440), 40, replace=False))
    values = rng.normal(size=len(observed_minutes))
    query_minutes = rng.integers(-1500, 1500, 30_000)
    queries_df = make_timestamped_rows(
        spark, query_minutes, query_minutes * 0.0, "instant"
    ).drop("value")
    observations_df = make_timestamped_rows(spark, observed_minutes, values, "instant")
    result_df = interpolate(
        queries_df, observations_df, ["location"], ["value"], 90 * MINUTE_MICROS
    )

    offsets = observed_minutes - query_minutes[:, None]
    in_tolerance = np.abs(offsets) <= 90
    is_bracketed = (in_tolerance & (offsets <= 0)).any(axis=1) & (
        in_tolerance & (offsets >= 0)
    ).any(axis=1)
    expected = np.where(
        is_bracketed, np.interp(query_minutes, observed_minutes, values), None
    )
    assert 0.2 < is_bracketed.mean() < 0.8
    assert_same_rows(result_df.select("n", "value"), enumerate(expected))


def test_trailing_levels_include_window_start_and_exclude_current_timestamp(spark):
    rng = np.random.default_rng(8)
    minutes = 30 * rng.choice(np.r_[-60:60, 200:230, 900], 3000)
    values = rng.uniform(0, 500, len(minutes))
    result_df = compute_trailing_levels(
        make_timestamped_rows(spark, minutes, values, "measured_at")
    )

    expected = []
    for current_minute in np.unique(minutes).tolist():
        previous_minute = max(minutes[minutes < current_minute].tolist(), default=None)
        previous_value = (
            None
            if previous_minute is None
            else values[minutes == previous_minute].mean()
        )
        window_values = values[
            (minutes < current_minute) & (minutes >= current_minute - 1440)
        ]
        window_stats = (
            (window_values.mean(), window_values.max())
            if len(window_values)
            else (None, None)
        )
        expected.append(
            (
                current_minute,
                previous_minute,
                previous_value,
                len(window_values),
                *window_stats,
            )
        )
    minute_exprs = (
        f"unix_seconds({name}) DIV 60" for name in ("measured_at", "previous_at")
    )
    level_columns = ("previous_value", "count_24h", "mean_24h", "max_24h")
    assert_same_rows(result_df.selectExpr(*minute_exprs, *level_columns), expected)


def test_single_station_day_is_spread_across_partitions(spark):
    minutes = np.arange(1440)
    levels_df = compute_trailing_levels(
        make_timestamped_rows(spark, minutes, minutes * 0.1, "measured_at")
    )
    partition_ids = (
        levels_df.selectExpr("spark_partition_id() AS task", "count_24h")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < len(minutes) / 3
