"""Tests on small datasets with manually calculated expected results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from aerocohort.plans import (
    calibration,
    cohort_reports,
    imagery,
    quality,
    rasters,
    stations,
    surroundings,
    volumes,
)
from aerocohort.settings import AOD, DEFAULTS, LANDCOVER, POPULATION, WEATHER
from tests.builders import centre, format_iso_timestamp, make_pixel, reading
from tests.comparison import assert_same_rows

SINGLE_SPLIT_SETTINGS = replace(DEFAULTS.with_split(window_count=1), collections=(AOD,))
HERE, BESIDE, FAR = (centre(AOD, x, 100) for x in (100, 102, 900))


@pytest.fixture
def study(tables):
    """Build input tables where training ends on 2023-03-15 and validation on 2023-06-15."""
    return tables(
        readings=[
            reading(1, "2023-01-01T00:00:00Z", value=10.0, **FAR),
            reading(2, "2023-03-14T00:00:00Z", value=30.0, **HERE),
            reading(3, "2023-03-15T00:00:00Z", value=20.0, **HERE),
            reading(4, "2023-04-01T00:00:00Z", value=40.0, **HERE),
            reading(5, "2023-06-15T00:00:00Z", value=-1.0),
            reading(6, "2022-01-01T00:00:00Z", value=3.0, parameter="no2"),
            reading(7, "2022-05-01T00:00:00Z", value=5.0, parameter="no2"),
        ],
        aod_pixels=[
            make_pixel(AOD, "2023-03-14T10:00", "100", **HERE),
            make_pixel(AOD, "2023-03-15T10:00", "300", **HERE),
            make_pixel(AOD, "2023-04-01T10:00", "700", **BESIDE),
        ],
    )


def test_training_features_exclude_validation_period_imagery(spark, study):
    result_df = imagery.cohort_place_features(spark, study, SINGLE_SPLIT_SETTINGS)
    assert_same_rows(
        result_df.select("cohort_type", "row_count", "optical_depth_047_mean"),
        [("training", 1, None), ("training", 1, 100.0), ("validation", 2, 300.0)],
    )


def test_sample_coverage_reports_missing_imagery_by_reason(spark, study):
    result_df = imagery.sample_coverage(spark, study, SINGLE_SPLIT_SETTINGS)
    expected = [
        (0, "training", "aod", 1, 0, 1, 0.5),
        (0, "validation", "aod", 1, 1, 0, 0.5),
    ]
    assert_same_rows(result_df, expected)


def test_drift_is_max_distance_between_distributions(spark, study):
    result_df = cohort_reports.cohort_value_drift(spark, study, SINGLE_SPLIT_SETTINGS)
    assert_same_rows(result_df, [(0, "[XA]", 2, 2, 20.0, 30.0, 0.5)])


def test_cohort_windows_are_computed_per_pollutant(spark, study):
    result_df = cohort_reports.multi_pollutant_cohorts(
        spark, study, SINGLE_SPLIT_SETTINGS
    )
    assert_same_rows(
        result_df.select("pollutant", "cohort", "row_count", "places", "mean_value"),
        [
            ("pm25", "0_2023-01-01_2023-03-15", 2, 2, 20.0),
            ("pm25", "0_2023-03-15_2023-06-15", 2, 1, 30.0),
            ("no2", "0_2022-01-01_2022-02-01", 1, 1, 3.0),
            ("no2", "0_2022-02-01_2022-05-01", 0, 0, None),
        ],
    )


def test_latest_sample_strictly_precedes_reading_date(spark, study):
    result_df = imagery.latest_sample_features(spark, study, (AOD,)).dropna()
    expected = [(date(2023, 3, 15), 100.0, 1), (date(2023, 4, 1), 300.0, 17)]
    assert_same_rows(result_df.select("day", "sample_value", "age_days"), expected)


def test_missing_aod_falls_back_to_nearest_valid_pixel(spark, study):
    result_df = imagery.nearest_aod_pixel(spark, study).select(
        "cell_x", "squared_offset", "aod"
    )
    assert_same_rows(
        result_df,
        [(None, None, None), (100, 0, 100.0), (100, 0, 300.0), (102, 4, 700.0)],
    )


def test_imagery_requests_merge_overlapping_date_ranges(spark, study):
    assert_same_rows(
        imagery.imagery_requests(spark, study, SINGLE_SPLIT_SETTINGS).drop(
            "collection", "cell_y"
        ),
        [
            (900, date(2023, 1, 1), date(2023, 1, 2), 1),
            (100, date(2023, 3, 14), date(2023, 3, 16), 2),
            (100, date(2023, 4, 1), date(2023, 4, 2), 1),
        ],
    )


def test_sensor_calibration_fits_slope_and_intercept(spark, tables):
    readings = []
    for hour in range(12):
        timestamp = format_iso_timestamp(datetime(2023, 1, 1, hour))
        readings.append(reading(hour, timestamp, value=1.0 + hour))
        readings.append(
            reading(
                100 + hour, timestamp, value=2.0 * hour, sourcetype="other", x=10.001
            )
        )
        readings.append(
            reading(
                200 + hour, timestamp, value=9.0 * hour, sourcetype="other", x=10.01
            )
        )
    result_df = calibration.sensor_calibration(spark, tables(readings=readings))
    assert_same_rows(
        result_df.select("x", "shared_hours", "slope", "intercept"),
        [(10.001, 12, 0.5, 1)],
    )


def test_annual_statistics_weight_days_equally(spark, tables):
    readings = [reading(1, value=10.0), reading(2, value=30.0)]
    readings.append(reading(3, "2023-04-06T00:00:00Z", value=50.0))
    result_df = stations.annual_station_statistics(spark, tables(readings=readings))
    assert_same_rows(result_df, [("Mill", 2023, 2, 2 / 365, 35.0, 50.0, 1)])


def test_population_weighted_exposure_uses_nearest_station(spark, tables):
    population_by_cell = {100: "300", 103: "100", 500: "9000"}
    input_dir = tables(
        readings=[reading(1, value=10.0, **HERE), reading(2, value=50.0, **BESIDE)],
        population_pixels=[
            make_pixel(
                POPULATION, "2020-01-01", population, **centre(POPULATION, x, 100)
            )
            for x, population in population_by_cell.items()
        ],
    )
    result_df = surroundings.population_weighted_exposure(spark, input_dir)
    assert_same_rows(result_df, [(2023, "[XA]", 2, 400.0, 20.0)])


def test_place_overlap_labels_training_validation_or_both(spark, tables):
    observations = [
        ("01-01", 1),
        ("03-01", 2),
        ("03-10", 2),
        ("03-20", 2),
        ("04-01", 3),
        ("06-15", 4),
    ]
    readings = [
        reading(n, f"2023-{day}T08:00:00Z", x=x)
        for n, (day, x) in enumerate(observations)
    ]
    assert_same_rows(
        cohort_reports.cohort_place_overlap(
            spark, tables(readings=readings * 2), SINGLE_SPLIT_SETTINGS
        ),
        [
            (0, 1.0, 20.0, 1, 0, "training_only", None),
            (0, 2.0, 20.0, 2, 1, "both", 10),
            (0, 3.0, 20.0, 0, 1, "validation_only", None),
        ],
    )


def test_monthly_composite_anomaly_is_relative_to_overall_median(spark, tables):
    aod_samples = [("03-01", "100")] * 2 + [
        ("03-05", "400"),
        ("03-09", "200"),
        ("03-10", "masked"),
    ]
    pixels = [
        make_pixel(AOD, f"2023-{day}", aod, **HERE)
        for day, aod in [*aod_samples, ("04-30", "900")]
    ]
    assert_same_rows(
        rasters.aod_monthly_composite(spark, tables(aod_pixels=pixels)),
        [
            (100, 100, date(2023, 3, 1), 4, 3, 150.0, 400.0, -50.0),
            (100, 100, date(2023, 4, 1), 1, 1, 900.0, 900.0, 700.0),
        ],
    )


def test_regrid_counts_masked_pixels_but_excludes_them_from_mean(spark, tables):
    coords = centre(WEATHER, 3, 4)
    humidities = [(1, "40"), (1, "60"), (2, "70"), (3, None)]
    input_dir = tables(
        aod_pixels=[
            make_pixel(AOD, "2023-03-01", aod, **coords)
            for aod in ("100", "300", None, "NaN")
        ],
        weather_pixels=[
            make_pixel(WEATHER, f"2023-03-0{day}", "9", humidity, *"0000", **coords)
            for day, humidity in humidities
        ],
    )
    assert_same_rows(
        rasters.aod_weather_regrid(spark, input_dir),
        [
            (3, 4, date(2023, 3, 1), 4, 0.5, 200.0, 50.0),
            (3, 4, date(2023, 3, 2), 0, None, None, 70.0),
        ],
    )


def test_conflicting_readings_require_multiple_distinct_ids(spark, tables):
    readings = [
        *[reading(1, value=10.0), reading(4, location="Pier")] * 2,
        reading(2, "2023-04-05T06:00:00Z", value=14.0),
        reading(3, value=float("nan")),
    ]
    assert_same_rows(
        quality.conflicting_readings(spark, tables(readings=readings)),
        [("Mill", "pm25", datetime(2023, 4, 5, 6), 3, 1, 2, 10.0, 14.0)],
    )


def test_city_daily_means_weight_stations_equally_by_local_date(spark, tables):
    timestamps = {"utc": "2023-04-05T22:00:00Z", "local": "2023-04-06T03:30:00+05:30"}
    readings = [
        reading(1, value=10.0, **timestamps),
        reading(2, value=30.0, **timestamps),
        reading(3, value=50.0, location="Pier", city="[Town,Port,Town]", **timestamps),
        reading(4, value=99.0, city="Town", **timestamps),
    ]
    local_date = date(2023, 4, 6)
    assert_same_rows(
        stations.city_daily_means(spark, tables(readings=readings)),
        [
            ("Town", local_date, 3, 2, 35.0, 50.0),
            ("Port", local_date, 1, 1, 50.0, 50.0),
        ],
    )


def test_hourly_table_converts_gas_units_and_drops_particulates_in_ppm(spark, tables):
    readings = [
        reading(1, value=10.0),
        reading(2, "2023-04-05T06:59:59Z", value=20.0),
        reading(3, parameter="no2", value=0.01, unit="ppm"),
        reading(4, parameter="pm10", unit="ppm"),
        reading(5, parameter="co", value=-1.0),
        reading(6, "2023-04-05T07:00:00Z", parameter="o3", value=40.0, unit="ug/m3"),
    ]
    assert_same_rows(
        stations.hourly_pollutant_table(spark, tables(readings=readings * 2)),
        [
            ("Mill", datetime(2023, 4, 5, 6), 3, 15.0, None, 18.82, None, None, None),
            ("Mill", datetime(2023, 4, 5, 7), 1, None, None, None, 40.0, None, None),
        ],
    )


def test_pollution_episode_ends_at_threshold_or_missing_day(spark, tables):
    observations = [
        (1, 40.0),
        (2, 50.0),
        (2, 70.0),
        (3, 60.0),
        (4, 35.0),
        (5, 80.0),
        (7, 80.0),
    ]
    readings = [
        reading(n, f"2023-04-0{d}T06:00:00Z", value=v)
        for n, (d, v) in enumerate(observations)
    ]
    assert_same_rows(
        stations.pollution_episodes(spark, tables(readings=readings)),
        [
            (
                "Mill",
                date(2023, 4, 1),
                date(2023, 4, 3),
                3,
                160 / 3,
                60.0,
                date(2023, 4, 2),
            )
        ],
    )


def test_population_buffers_sum_cell_means_within_radius(spark, tables):
    """At the equator, the centres of neighbouring cells are 999 m apart."""
    population_samples = [
        (0, 0, "10"),
        (0, 0, "30"),
        (1, 0, "5"),
        (1, 1, "7"),
        (4, 0, "100"),
        (5, 1, "9"),
    ]
    coords = centre(POPULATION, 0, 0)
    input_dir = tables(
        readings=[reading(1, **coords)],
        population_pixels=[
            make_pixel(POPULATION, "2020-01-01", population, **centre(POPULATION, x, y))
            for x, y, population in [*population_samples, (0, 2, "masked")]
        ],
    )
    expected_buffers = [(1000, 2, 25.0), (3000, 3, 32.0), (5000, 4, 132.0)]
    assert_same_rows(
        surroundings.population_buffers(spark, input_dir),
        [(*coords.values(), *b) for b in expected_buffers],
    )


def test_dominant_landcover_breaks_ties_by_lowest_class_code(spark, tables):
    landcover_samples = [
        (0, 0, "50"),
        (5, -5, "50E0"),
        *[(1, 0, "40")] * 2,
        (2, 2, "80"),
        (6, 0, "80"),
    ]
    coords = centre(LANDCOVER, 0, 0)
    input_dir = tables(
        readings=[reading(1, **coords)],
        landcover_pixels=[
            make_pixel(LANDCOVER, "2019-01-01", class_code, **centre(LANDCOVER, x, y))
            for x, y, class_code in landcover_samples
        ],
    )
    expected_shares = [
        (40.0, 2, 0.4, True),
        (50.0, 2, 0.4, False),
        (80.0, 1, 0.2, False),
    ]
    assert_same_rows(
        surroundings.landcover_shares(spark, input_dir),
        [(*coords.values(), *s) for s in expected_shares],
    )


def test_neighbour_interpolation_weights_by_inverse_squared_distance(spark, tables):
    """At the equator, 0.1 degrees of longitude is 11 km, including across the antimeridian."""
    value_by_longitude = {179.95: 10.0, -179.95: 20.0, -179.75: 50.0}
    readings = [
        reading(n, x=x, y=0.0, value=value_by_longitude[x])
        for n, x in enumerate(value_by_longitude)
    ]
    readings.append(reading(9, "2023-04-06T06:00:00Z", x=179.95, y=0.0, value=7.0))
    result_df = surroundings.neighbour_interpolation(spark, tables(readings=readings))
    assert_same_rows(
        result_df.select("value", "neighbours", "estimate"),
        [(10.0, 1, 20.0), (20.0, 2, 18.0), (50.0, 1, 20.0), (7.0, 0, None)],
    )


def test_heavy_locations_require_at_least_one_percent_of_rows(spark, tables):
    row_counts = {"Mill": 197, "Pier": 2, "Dam": 1, None: 50}
    readings = [
        reading(n, location=loc)
        for n, loc in enumerate(row_counts)
        for _ in range(row_counts[loc])
    ]
    result_df = volumes.heavy_locations(spark, tables(readings=readings))
    assert_same_rows(result_df, [("Mill", 200, 197), ("Pier", 200, 2)])


def test_constant_feature_has_null_correlation(spark, tables):
    aod_samples = [(1.0, "10"), (2.0, "30"), (3.0, "20"), (4.0, "masked")]
    input_dir = tables(
        readings=[reading(int(x), x=x, value=x) for x, _ in aod_samples],
        aod_pixels=[make_pixel(AOD, "2023-04-05", aod, x=x) for x, aod in aod_samples],
        population_pixels=[
            make_pixel(POPULATION, "2020-01-01", "5", x=x) for x, _ in aod_samples
        ],
    )
    population_col, aod_col = (
        f"{collection.bands[0]}_mean" for collection in (POPULATION, AOD)
    )
    rows = calibration.feature_correlations(spark, input_dir).collect()
    assert len(rows) == 91
    assert_same_rows(
        [row for row in rows if row.pairs],
        [
            (population_col, aod_col, 3, None),
            (population_col, "value", 4, None),
            (aod_col, "value", 3, 0.5),
        ],
    )


def test_aod_calibration_fits_regression_per_country_with_enough_days(spark, tables):
    """The values follow 5 + AOD / 10 with residuals of +/-2."""
    pairs = [("100", 13.0), ("100", 17.0), ("300", 33.0), ("300", 37.0)] * 9
    input_dir = tables(
        readings=[
            reading(n, x=float(n), value=value, country="[XA]" if n < 32 else "[XB]")
            for n, (_, value) in enumerate(pairs)
        ],
        aod_pixels=[
            make_pixel(AOD, "2023-04-05", aod, x=float(n))
            for n, (aod, _) in enumerate(pairs)
        ],
    )
    result_df = calibration.country_aod_calibration(spark, input_dir)
    assert_same_rows(result_df, [("[XA]", 32, 0.1, 5.0, 2.0, 100 / 104)])
