"""Test the skew-handling operators against brute-force results on data with a hot key."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from aerocohort.models.gains import relative_gains
from aerocohort.operators import joins
from aerocohort.operators.feed import apply_corrections
from aerocohort.operators.joins import (
    LookupTable,
    skew_join,
    many_to_many_join,
    prefilter_by_keys,
)
from aerocohort.operators.ordered import quantile, rank_values, find_value_runs
from aerocohort.operators.sites import group_into_sites
from aerocohort.sources.workspace import create_small_df
from tests.builders import make_dataframe, make_message, reading
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_quantiles_are_exact_across_slices(spark):
    rng = random.Random(1)
    groups = {
        "hot": [round(rng.expovariate(0.1), 1) for _ in range(3000)],
        None: [float(rng.randrange(200)) for _ in range(400)],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        create_small_df(spark, rows, "key string, value double")
        .groupBy("key", "value")
        .count()
    )
    probabilities = [0, 0.5, 0.95, 1]
    quantiles_df = (
        rank_values(histogram_df, ["key"])
        .groupBy("key")
        .agg(*map(quantile, probabilities))
    )
    assert_same_rows(
        quantiles_df,
        [(k, *np.quantile(v, probabilities).tolist()) for k, v in groups.items()],
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_value_runs_are_merged_across_slices(spark, min_length):
    rng = random.Random(min_length)
    series_by_key = {
        "flickering": [rng.choice([0.0, 0.0, 1.0]) for _ in range(400)],
        "stuck": [1.0] + [2.0] * 400 + [1.0],
        "short": [5.0],
    }
    timestamps = [datetime(2023, 1, 1, i // 150) for i in range(402)]
    rows, expected = [], []
    for key, series in series_by_key.items():
        rows += [
            (key, n, timestamps[n].replace(tzinfo=UTC), value)
            for n, value in enumerate(series)
        ]
        for run_number, (value, run) in enumerate(
            groupby(range(len(series)), series.__getitem__), 1
        ):
            ids = list(run)
            next_run_start = (
                timestamps[ids[-1] + 1] if ids[-1] + 1 < len(series) else None
            )
            times = (timestamps[ids[0]], timestamps[ids[-1]], next_run_start)
            if len(ids) >= min_length:
                expected.append((key, run_number, value, len(ids), ids[0], *times))
    rng.shuffle(rows)
    schema = "key string, unique_id bigint, measured_at timestamp, value double"
    runs_df = find_value_runs(
        create_small_df(spark, rows, schema), ["key"], ["value"], min_length
    )
    assert_same_rows(runs_df, expected)


def assert_join_complete_and_balanced(joined_df, expected_df):
    rows = collect_rows(joined_df.select("*", spark_partition_id()))
    assert Counter(row[:-1] for row in rows) == Counter(collect_rows(expected_df))
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_plain_join_and_distributes_hot_key(spark, how):
    left_rows = [(max(n - 3000, 0), n) for n in range(3020)] * 2 + [(None, -1)]
    left = create_small_df(spark, left_rows, "key int, a int")
    right = create_small_df(
        spark, [(max(n - 1, 0), n) for n in range(10)], "key int, b int"
    )
    assert_join_complete_and_balanced(
        skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize(("how", "key"), [("inner", 0), ("left_anti", 1)])
def test_skew_join_distributes_duplicate_rows_across_partitions(spark, how, key):
    left = spark.range(6400, numPartitions=64).selectExpr(
        "id DIV 6400 AS key", "'copy' AS text"
    )
    right = create_small_df(spark, [(key,)], "key bigint")
    assert_join_complete_and_balanced(
        skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.fixture
def busiest_shares(monkeypatch):
    """Track the largest partition's fraction of rows, by first join key, for joins of 1,000+ rows."""
    max_fractions = {}
    original_join = joins.shuffle_join

    def join_and_record_skew(left, right, keys, how="inner"):
        joined_df = original_join(left, right, keys, how)
        partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
        if partition_sizes.total() >= 1000:
            max_fractions[keys[0]] = max(
                max_fractions.get(keys[0], 0),
                max(partition_sizes.values()) / partition_sizes.total(),
            )
        return joined_df

    monkeypatch.setattr(joins, "shuffle_join", join_and_record_skew)
    return max_fractions


def test_relative_gains_distributes_hot_station_and_area_across_partitions(
    spark, busiest_shares
):
    observations = [("roaming", area) for area in range(1001)]
    observations += [(f"fixed {n}", area) for n in range(1, 1001) for area in (0, n)]
    rows = [(unique_id, *pair, 10.0) for unique_id, pair in enumerate(observations)]
    readings_df = create_small_df(
        spark, rows, "unique_id bigint, location string, cell int, value double"
    )
    gains_df = relative_gains(readings_df, ["cell"], iterations=1)
    expected = [
        ("roaming", 1.0, 1001, 1001),
        *((f"fixed {n}", 1.0, 2, 2) for n in range(1, 1001)),
    ]
    assert_same_rows(gains_df, expected)
    assert max(busiest_shares[key] for key in ("cell", "location", "area")) < 1 / 3


def test_group_into_sites_distributes_large_site_across_partitions(
    spark, busiest_shares
):
    rows = [(10 + n * 1e-7, 50.0, 2) for n in range(2000)]
    sites_df = group_into_sites(
        create_small_df(spark, rows, "x double, y double, count bigint"), 100
    )
    assert_same_rows(sites_df, [(x, y, 10.0, 50.0, 2000, 4000) for x, y, _ in rows])
    assert busiest_shares["site"] < 1 / 2


def test_apply_corrections_distributes_duplicate_readings_across_partitions(
    spark, busiest_shares
):
    readings = [reading(0)] * 6400 + [reading(1), reading(1), reading(2)]
    archive_df = make_dataframe(spark, "readings", readings).repartition(64)
    feed_df = make_dataframe(
        spark, "reading_feed", [make_message(1, unique_id=1, value=99.0)]
    )
    corrected_df = apply_corrections(archive_df, feed_df).select("unique_id", "value")
    assert Counter(collect_rows(corrected_df)) == {
        (0, 12.0): 6400,
        (1, 99.0): 1,
        (2, 12.0): 1,
    }
    assert busiest_shares["unique_id"] < 1 / 2


@pytest.mark.parametrize(("lefts", "rights"), [(300, 30), (0, 3000), (3000, 0)])
def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark, lefts, rights):
    def make_skewed_df(hot_row_count, value_column):
        rows = [
            (max(n - hot_row_count, 0), n) for n in range(hot_row_count + 10)
        ] * 2 + [(None, -1)]
        return create_small_df(spark, rows, f"key int, {value_column} int")

    left = make_skewed_df(lefts, "a")
    right = make_skewed_df(rights, "b")
    assert_join_complete_and_balanced(
        many_to_many_join(left, right, ["key"]), left.join(right, "key")
    )


@pytest.mark.parametrize(
    ("room", "most_kept"), [(0, 100_000), (1000, 10_240), (2**20, 100)]
)
def test_prefilter_keeps_all_matching_keys_at_any_broadcast_threshold(
    spark, monkeypatch, room, most_kept
):
    monkeypatch.setattr("aerocohort.operators.joins.BROADCAST_BYTES", room)
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 10_000, 100), ["id"], axes=["id"]
    )
    retained_keys = {key for (key,) in collect_rows(filtered_df)}
    assert (
        retained_keys >= set(range(0, 10_000, 100)) and len(retained_keys) <= most_kept
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("aerocohort.operators.joins.BROADCAST_BYTES", 1000)
    df = create_small_df(spark, [(1,), (2,)], "key int")
    for text, is_broadcast in (("short", True), ("long" * 300, False)):
        lookup = LookupTable.store(
            create_small_df(spark, [(1, text)], "key int, text string")
        )
        joined_df = lookup.attach(df, ["key"])
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert_same_rows(joined_df, [(1, text), (2, None)])
