import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerocohort.operators.cohorts import build_cohorts
from aerocohort.operators.sampling import prefilter_pixels
from aerocohort.operators.windows import find_windows
from aerocohort.plans.cohort_reports import cohort_date_bounds, cohort_extents
from aerocohort.plans.stages import (
    StudyPipeline,
    cohort_builder,
    feature_builder,
    satellite_features,
)
from aerocohort.settings import (
    AOD,
    DEFAULTS,
    POPULATION,
    FeatureSettings,
    FilterSettings,
)
from aerocohort.sources.inputs import Inputs, SchemaError
from aerocohort.sources.workspace import create_small_df
from tests.builders import make_pixel, reading
from tests.comparison import assert_same_rows, collect_rows

SINGLE_SPLIT_SETTINGS = DEFAULTS.with_split(window_count=1).with_bands(
    [*AOD.bands, "avg_rad"]
)


@pytest.fixture
def small_study(tables):
    """Create study inputs where training runs up to 2023-03-15 and validation up to 2023-06-15."""
    return tables(
        readings=[
            reading(1, "2023-01-01T00:00:00Z", city=None),
            reading(1, "2023-01-01T00:00:00Z", city=None),
            reading(2, "2023-01-01T08:00:00Z", parameter="pm25_raw"),
            reading(3, "2023-03-14T23:59:59.999Z", value=500.0),
            reading(4, "2023-03-15T00:00:00Z", value=985.0),
            reading(5, "2023-03-16T00:00:00Z", x=None),
            reading(6, "2023-06-15T00:00:00Z"),
        ],
        aod_pixels=[
            make_pixel(AOD, "2023-01-02T23:59", "100"),
            make_pixel(AOD, "2023-01-03T00:00", "9000"),
            make_pixel(AOD, "2023-03-14T00:00", "400"),
            make_pixel(AOD, "2023-03-14T00:00", "masked"),
        ],
    )


def test_cohort_builder_stores_raw_columns_and_logs_row_counts(
    spark, small_study, output, caplog
):
    caplog.set_level(logging.INFO, "aerocohort")
    first_run_rows = collect_rows(
        cohort_builder(spark, small_study, SINGLE_SPLIT_SETTINGS, output)
    )
    assert sorted(row[0] for row in first_run_rows) == [1, 2, 3]
    assert "extreme: 5 rows left, 1 dropped" in caplog.text
    assert "valid_point: 4 rows left, 1 dropped" in caplog.text
    assert "No data for validation window 0_2023-03-15_2023-06-15" in caplog.text
    assert_same_rows(
        cohort_builder(spark, small_study, SINGLE_SPLIT_SETTINGS, output),
        first_run_rows,
    )
    stored_df = spark.read.parquet(f"{output}/cohorts")
    assert set(Inputs(spark, small_study).readings().columns) < set(stored_df.columns)


def test_disabled_filter_does_not_drop_rows(spark, small_study):
    settings = replace(
        SINGLE_SPLIT_SETTINGS,
        filters=FilterSettings(enabled=("pollutant", "non_negative")),
    )
    cohorts_df = cohort_builder(spark, small_study, settings).filter("value > 500")
    assert collect_rows(cohorts_df.select("unique_id", "cohort_type")) == [
        (4, "validation")
    ]


def test_pixel_is_counted_once_per_matching_row(spark, small_study):
    assert collect_rows(
        satellite_features(spark, small_study, SINGLE_SPLIT_SETTINGS)
    ) == [(10.0, 20.0, 200.0, None)]


def test_feature_table_has_configured_columns(spark, small_study, output):
    cohort_builder(spark, small_study, SINGLE_SPLIT_SETTINGS, output)

    def build_features(**feature_options):
        settings = replace(
            SINGLE_SPLIT_SETTINGS, features=FeatureSettings(**feature_options)
        )
        return feature_builder(spark, small_study, settings, f"{output}/cohorts")

    features_df = build_features(core=("city", "avg_rad_mean"), categorical=("city",))
    expected_columns = [
        "value",
        "city",
        "avg_rad_mean",
        "city_code",
        "optical_depth_047_mean",
    ]
    assert features_df.columns[3:] == expected_columns
    assert_same_rows(
        features_df.select("unique_id", "city_code"), [(1, 1), (2, 0), (3, 0)]
    )
    with pytest.raises(ValueError, match=r"\['altitude', 'colour'\]"):
        build_features(core=("x", "colour"), categorical=("altitude",))


def test_restart_reruns_only_incomplete_or_stale_stages(spark, small_study, output):
    assert StudyPipeline(spark, small_study, SINGLE_SPLIT_SETTINGS, output).run(
        "cohorts"
    ) == ["windows", "cohorts"]
    # Simulate the partial output left by a feature stage that crashed mid-write.
    partial_output_dir = Path(output, "_drafts", "dead", "features")
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-0.parquet").write_text("half a file")

    assert StudyPipeline(spark, small_study, SINGLE_SPLIT_SETTINGS, output).run() == [
        "features"
    ]
    assert StudyPipeline(spark, small_study, SINGLE_SPLIT_SETTINGS, output).run() == []
    unfiltered_pipeline = StudyPipeline(
        spark,
        small_study,
        replace(SINGLE_SPLIT_SETTINGS, filters=FilterSettings(())),
        output,
    )
    assert unfiltered_pipeline.run() == ["cohorts", "features"]
    assert unfiltered_pipeline.features.read().count() == 4


def test_schemas_are_validated_before_any_write(spark, small_study, output):
    pq.write_table(pa.table({"time": ["noon"]}), f"{small_study}/aod_pixels.parquet")
    with pytest.raises(
        SchemaError, match="aod_pixels.time should be bigint but is string"
    ):
        StudyPipeline(spark, small_study, SINGLE_SPLIT_SETTINGS, output).run()
    assert not Path(output).exists()


def test_build_cohorts_uses_one_shuffle_and_predicate_pushdown(spark, tiny_dir, capsys):
    readings_df = Inputs(spark, tiny_dir).readings()
    windows = find_windows(readings_df, DEFAULTS.split)
    build_cohorts(readings_df, windows, DEFAULTS.filters).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert f"LessThan(date.utc,{windows[1].end_date})" in pushed_filters
    assert "StringContains(parameter,pm25)" in pushed_filters
    assert "LessThanOrEqual(value,500.0)" in pushed_filters
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_lookup_bounds_are_pushed_down_to_pixel_scans(spark, tiny_dir, capsys):
    lookups_df = create_small_df(
        spark, [(10.0, 20.0, date(2023, 1, 1))], "x double, y double, day date"
    )
    imagery = Inputs(spark, tiny_dir).imagery([AOD, POPULATION])
    prefilter_pixels(lookups_df, imagery).explain("formatted")
    temporal_filters, static_filters = (
        line for line in capsys.readouterr().out.splitlines() if "Pushed" in line
    )
    for bound in (
        "GreaterThanOrEqual(longitude,9.98",
        "LessThanOrEqual(latitude,20.01",
    ):
        assert bound in temporal_filters and bound in static_filters
    assert (
        "GreaterThanOrEqual(time,1672531200000), LessThanOrEqual(time,1672703999999)"
        in temporal_filters
    )
    assert "Equal(time" not in static_filters


def test_build_cohorts_avoids_map_side_aggregation_and_limits_partition_size(
    spark, tables, monkeypatch, capsys
):
    monkeypatch.setattr("aerocohort.session.TASK_ROWS", 50, raising=False)
    skewed_readings = [reading(i << 20, "2023-01-01T00:00:00Z") for i in range(500)]
    input_dir = tables(
        readings=[
            *skewed_readings,
            *skewed_readings,
            reading(1, "2023-06-15T00:00:00Z"),
        ]
    )
    readings_df = Inputs(spark, input_dir).readings()
    cohorts_df = build_cohorts(
        readings_df,
        find_windows(readings_df, SINGLE_SPLIT_SETTINGS.split),
        DEFAULTS.filters,
    )
    cohorts_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.partition("Exchange")[2]
    partition_sizes = (
        cohorts_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 500
        and max(size for _, size in partition_sizes) <= 50
    )
