"""Test fitted statistics against brute-force NumPy and pandas implementations."""

import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from aerocohort.functions.geo import cell_degrees
from aerocohort.models.kriging import KrigingModel, Neighbourhood
from aerocohort.models.linear import fit_ridge_models
from aerocohort.plans import calibration, surfaces
from aerocohort.sources.workspace import materialise, create_small_df
from tests.builders import reading
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.test_spatial import haversine

STATION_DAY_SCHEMA = "x double, y double, day date, aod double, value double"


def get_cell_days(pdf: pd.DataFrame) -> set[tuple]:
    cell_size = cell_degrees(1000)
    return set(zip(np.floor(pdf.x / cell_size), np.floor(pdf.y / cell_size), pdf.day))


def test_ridge_predictions_match_penalised_least_squares(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "aerocohort")
    feature_cols = [f"{band}_mean" for band in calibration.RIDGE_BANDS]
    daily = (
        run_sql("daily_place_features", data_dir)
        .to_pandas()
        .dropna(subset=feature_cols)
    )
    cohorts = {
        (split_id, cohort_type): daily[(daily.day >= start) & (daily.day < end)]
        for split_id, cohort_type, start, end in collect_rows(
            run_sql("time_splitter", data_dir)
        )
    }
    expected = []
    for split_id in range(3):
        training = cohorts[split_id, "training"]
        validation = cohorts[split_id, "validation"]
        scaled = (daily[feature_cols] - training[feature_cols].mean()) / training[
            feature_cols
        ].std(ddof=0)
        scaled["intercept"] = 1.0
        penalty = np.sqrt(0.1 * len(training)) * np.eye(5, 6)
        design_matrix = np.vstack([scaled.loc[training.index], penalty])
        weights = np.linalg.lstsq(
            design_matrix, np.append(training.value, np.zeros(5))
        )[0]
        predictions = validation.assign(
            prediction=scaled.loc[validation.index] @ weights
        )
        expected_pdf = predictions[["x", "y", "day", "value", "prediction"]]
        expected += [(split_id, *row) for row in expected_pdf.itertuples(index=False)]
    assert_same_rows(calibration.ridge_baseline(spark, data_dir), expected)
    assert caplog.text.count("intercept") == 3


def test_constant_feature_has_zero_coefficient(spark):
    examples = [(0, 1.0, 3.0, 2.0), (0, 2.0, 3.0, 4.0)]
    df = create_small_df(spark, examples, "g int, a double, b double, t double")
    model = fit_ridge_models(df, "g", ["a", "b"], "t", penalty=1.0)[0]
    assert model.coefficients == {"a": pytest.approx(0.5), "b": 0}
    assert_same_rows(df.select(model.prediction()), [(2.5,), (3.5,)])


def test_gains_match_ten_iterations_of_proportional_fitting(spark, awkward_dir):
    clean_table = run_sql("clean_readings", awkward_dir).select(
        ["location", "x", "y", "day", "value"]
    )
    readings = clean_table.drop_null().to_pandas().query("value > 0")
    cell_x, cell_y = (
        np.floor(readings[axis] / cell_degrees(27830)) + 0 for axis in "xy"
    )
    readings = readings.assign(area=readings.groupby([cell_x, cell_y, "day"]).ngroup())
    observations = (
        readings.groupby(["location", "area"], as_index=False)
        .value.mean()
        .assign(gain=1.0)
    )
    for _ in range(10):
        area_sums = observations.groupby("area")[["value", "gain"]].transform("sum")
        observations["level"] = area_sums.value / area_sums.gain
        station_sums = observations.groupby("location")[["value", "level"]].transform(
            "sum"
        )
        observations["gain"] = station_sums.value / station_sums.level
    observations["shared"] = observations.duplicated("area", keep=False)
    expected = observations.groupby("location").agg(
        {"gain": "first", "area": "size", "shared": "sum"}
    )
    assert_same_rows(
        calibration.station_relative_gains(spark, awkward_dir), expected.itertuples()
    )


def test_diurnal_clusters_are_compact_and_converged(spark, data_dir):
    readings = run_sql("clean_readings", data_dir).to_pandas()
    readings = readings.dropna(subset=["location", "local_instant"])
    readings["block"] = [
        int(timestamps["local"][11:13]) // 3 for timestamps in readings.date
    ]
    means = readings.pivot_table("value", "location", "block").dropna()
    profiles = means.div(means.mean(axis=1), axis=0).dropna()
    actual = (
        calibration.daily_rhythm_clusters(spark, data_dir)
        .toPandas()
        .set_index("location")
    )
    assert sorted(actual.index) == sorted(profiles.index)
    actual = actual.loc[profiles.index]
    assert (
        actual.reading_count == readings.groupby("location").size()[profiles.index]
    ).all()
    centroids = profiles.groupby(actual.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)
    assert (actual.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_handles_fewer_profiles_than_clusters(spark, tables):
    hourly_readings = [
        reading(hour, f"2023-04-05T{hour:02d}:00:00Z") for hour in range(24)
    ]
    clusters_df = calibration.daily_rhythm_clusters(
        spark, tables(readings=hourly_readings)
    )
    assert collect_rows(clusters_df) == [("Mill", 24, 0, 0.0)]


def test_kriging_weights_solve_the_covariance_system(spark):
    day = date(2023, 1, 1)
    stations = [(179.99, 0.0, day, 100.0, 30.0), (-179.98, 0.01, day, 200.0, 18.0)]
    targets = [(180.0, 0.0, day, 150.0), (180.0, 0.0, day + timedelta(days=1), 150.0)]
    model = KrigingModel(5.0, 0.1, 9.0, 1.0, 4000.0, Neighbourhood())
    distances = np.array(
        [[haversine(a[:2], b[:2]) for b in stations] for a in stations]
    )
    station_cov = 9 * np.exp(-distances / 4000)
    target_cov = np.array(
        [9 * np.exp(-haversine(s[:2], (180, 0)) / 4000) for s in stations]
    )
    weights = np.linalg.solve(station_cov + np.eye(2), target_cov)
    predictions_df = model.predict(
        create_small_df(spark, targets, "x double, y double, day date, aod double"),
        create_small_df(spark, stations, STATION_DAY_SCHEMA),
    )
    assert_same_rows(
        predictions_df,
        [
            (
                *targets[0],
                2,
                20.0,
                20 + weights @ [15, -7],
                np.sqrt(10 - weights @ target_cov),
            ),
            (*targets[1], 0, 20.0, 20.0, np.sqrt(10)),
        ],
    )


@pytest.mark.parametrize(("count", "degrees"), [(25, 0.3), (200, 0.065)])
def test_kriging_recovers_the_covariance_of_a_sparse_or_dense_field(
    spark, count, degrees
):
    rng = np.random.default_rng(5)
    points = rng.uniform(0, degrees, (count, 2)).tolist()
    distances = np.array([[haversine(a, b) for b in points] for a in points])
    covariance = 16 * np.exp(-distances / 10_000) + 4 * np.eye(count)
    fields = rng.multivariate_normal(np.zeros(count), covariance, 300)
    rows = [
        (
            *point,
            date(2023, 1, 1) + timedelta(days=day_offset),
            aod,
            20 + 0.05 * aod + residual,
        )
        for day_offset, field in enumerate(fields)
        for point, residual, aod in zip(points, field, rng.uniform(0, 900, count))
    ]
    model = KrigingModel.fit(
        materialise(create_small_df(spark, rows, STATION_DAY_SCHEMA)), Neighbourhood()
    )
    assert (model.intercept, model.slope) == pytest.approx((20, 0.05), rel=0.05)
    assert (model.sill, model.nugget, model.range_m) == pytest.approx(
        (16, 4, 10_000), rel=0.25
    )


def test_kriging_outperforms_linear_trend_on_held_out_stations(spark, data_dir):
    cv_results = surfaces.kriging_cross_validation(spark, data_dir).toPandas()
    errors = (cv_results.estimate - cv_results.value).abs()
    assert errors.mean() < (cv_results.trend - cv_results.value).abs().mean()
    assert cv_results.value.between(cv_results.low, cv_results.high).mean() > 0.9
    readings = run_sql("clean_readings", data_dir).to_pandas()
    assert get_cell_days(cv_results) >= get_cell_days(
        readings.query("abs(x) < 179.99 and abs(y) < 89")
    )


def test_surface_covers_cloudy_cells_and_has_narrower_intervals_near_stations(
    spark, data_dir
):
    surface = surfaces.kriged_daily_surface(spark, data_dir).toPandas()
    pixels = pd.read_parquet(f"{data_dir}/aod_pixels.parquet")[
        ["longitude", "latitude", "time"]
    ]
    pixels = pixels.dropna().set_axis(["x", "y", "time"], axis=1)
    pixels["day"] = pd.to_datetime(pixels.time, unit="ms").dt.date
    assert get_cell_days(surface) >= get_cell_days(pixels) and len(
        get_cell_days(surface)
    ) == len(surface)
    assert surface.drop(columns="aod").notna().all(axis=None)
    positive_cells = surface[surface.estimate > 0].dropna()
    width = (1 + positive_cells.high) / (1 + positive_cells.estimate)
    assert (
        width[positive_cells.stations > 0].max()
        <= width[positive_cells.stations == 0].min()
    )
