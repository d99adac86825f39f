"""Jobs that sample satellite imagery at the locations and dates of readings.

Jobs that take a ``pixel_store`` read from the folder written by ``store_imagery``, pruning the scan
to pixels near the requested locations.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from aerocohort.concurrency import run_concurrently
from aerocohort.functions.geo import CELL_COLUMNS, COORDINATE_COLUMNS, cell_columns
from aerocohort.functions.instants import HOUR_MICROS, from_epoch_millis
from aerocohort.functions.lists import list_entries
from aerocohort.operators.cleaning import clean_readings, filter_valid_readings
from aerocohort.operators.cohorts import select_cohort_readings
from aerocohort.operators.features import (
    daily_features,
    compute_cohort_features,
    compute_grid_features,
)
from aerocohort.operators.joins import skew_join, prefilter_by_keys
from aerocohort.operators.pixels import (
    extract_primary_band,
    to_gridded_pixels,
    to_typed_samples,
)
from aerocohort.operators.sampling import (
    compute_coverage,
    compute_daily_series,
    sample_pixels,
    get_sampled_date_ranges,
    build_weighted_lookups,
    with_nearest_clear_cell,
)
from aerocohort.operators.timelines import interpolate, asof_join
from aerocohort.operators.windows import (
    COHORT_KEY,
    assign_windows,
    find_windows,
    filter_to_window_bounds,
)
from aerocohort.settings import (
    AOD,
    DEFAULTS,
    NIGHTLIGHT,
    POPULATION,
    SURFACE,
    WEATHER,
    Collection,
    Settings,
)
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.pixel_store import (
    ANY_TIME,
    MAX_FILES,
    Margin,
    PixelStore,
    load_imagery,
)
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import materialise, resolve_output_folder

# Weather bands interpolated to each reading's timestamp, keyed by alias.
_WEATHER_QUANTITIES = {
    "temperature": "temperature_2m_above_ground",
    "east": "u_component_of_wind_10m_above_ground",
    "north": "v_component_of_wind_10m_above_ground",
}


def select_bands(
    spark: SparkSession, data_dir: str, collection: Collection = SURFACE
) -> DataFrame:
    """Read a collection's raw pixels, keeping only its configured bands."""
    return Inputs(spark, data_dir).pixels(collection)


def normalise_samples(
    spark: SparkSession, data_dir: str, collection: Collection = WEATHER
) -> DataFrame:
    """Convert raw pixels to typed samples: drop incomplete rows, parse bands, add a timestamp."""
    return to_typed_samples(Inputs(spark, data_dir).pixels(collection), collection)


def imagery_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the grid cells and date ranges to request from each collection to cover the cohorts.

    Requests for the same cell are merged when their date ranges overlap or are adjacent.
    """
    return get_sampled_date_ranges(
        _cohort_place_days(Inputs(spark, data_dir), settings), settings.collections
    )


def store_imagery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pixel_store: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Store all valid pixels for lookup by location and date range, and return counts by year.

    Reruns on the same ``pixel_store`` are incremental and read only new raw files. Small files are
    then compacted in each folder that has more than ``max_files`` files.
    """
    store = PixelStore(spark, resolve_output_folder(spark, pixel_store))
    store.follow(Inputs(spark, data_dir), settings.collections)
    store.compact(settings.collections, max_files)
    return store.inventory(settings.collections)


def city_imagery_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pixel_store: str | None = None,
    cities: Sequence[str] = ("Tavrenmoor", "Port Ulmeqi"),
    start: date = date(2023, 1, 1),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """Return daily band time series for the cities' station cells, from ``start`` up to ``end``.

    A city's stations are the locations of its valid readings on any date. The date range does not
    apply to static collections. If ``pixel_store`` is not given, all imagery is stored first. Scan
    statistics for the store request are logged.
    """
    inputs = Inputs(spark, data_dir)
    store = PixelStore(spark, resolve_output_folder(spark, pixel_store))
    if not pixel_store:
        store.write(inputs.imagery(settings.collections))
    matched_city = explode(
        array_intersect(list_entries(col("city")), lit(list(cities)))
    )
    readings = filter_valid_readings(inputs.readings(), settings.filters)
    locations = materialise(
        readings.select(matched_city.alias("city_name"), *COORDINATE_COLUMNS).distinct()
    )
    request = store.request(
        locations, dict.fromkeys(settings.collections, (start, end))
    )
    return compute_daily_series(locations, store.read(request), by="city_name")


def sample_union(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pixel_store: str | None = None,
) -> DataFrame:
    """Union all collections' samples into one wide table, tagged with cohort location and day."""
    inputs = Inputs(spark, data_dir)
    return _load_samples(
        _cohort_place_days(inputs, settings), inputs, settings.collections, pixel_store
    )


def sample_variable(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    collection: Collection = SURFACE,
    pixel_store: str | None = None,
) -> DataFrame:
    """Sample a time-varying collection over its sampling period for each cohort location-day."""
    inputs = Inputs(spark, data_dir)
    samples = _load_samples(
        _cohort_place_days(inputs, settings), inputs, [collection], pixel_store
    )
    return samples.drop("collection")


def sample_static(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    collection: Collection = POPULATION,
    pixel_store: str | None = None,
) -> DataFrame:
    """Sample every version of a static collection at each cohort location."""
    inputs = Inputs(spark, data_dir)
    locations = (
        _cohort_place_days(inputs, settings)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("day").alias("day"))
    )
    return _load_samples(locations, inputs, [collection], pixel_store).drop(
        "collection", "day"
    )


def sample_coverage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pixel_store: str | None = None,
) -> DataFrame:
    """Report imagery coverage per cohort and collection, with uncovered rows counted by reason."""
    inputs = Inputs(spark, data_dir)
    readings, windows = select_cohort_readings(
        inputs.readings(), settings, *COORDINATE_COLUMNS
    )
    lookups = materialise(build_weighted_lookups(readings))
    imagery = load_imagery(lookups, inputs, settings.collections, pixel_store, ANY_TIME)
    outcomes = ["covered", "other_time", "no_pixel"]
    return (
        assign_windows(compute_coverage(lookups, imagery), windows)
        .groupBy(*COHORT_KEY, "collection")
        .agg(
            *(
                expr(f"sum(IF(outcome = '{name}', weight, 0)) AS {name}")
                for name in outcomes
            )
        )
        .withColumn(
            "covered_share", expr("covered / (covered + other_time + no_pixel)")
        )
    )


def cohort_place_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    pixel_store: str | None = None,
) -> DataFrame:
    """Compute band means per cohort and location, without leaking future imagery into training."""
    inputs = Inputs(spark, data_dir)
    readings, windows = select_cohort_readings(
        inputs.readings(), settings, *COORDINATE_COLUMNS
    )
    lookups = materialise(build_weighted_lookups(readings))
    imagery = load_imagery(lookups, inputs, settings.collections, pixel_store)
    return compute_cohort_features(lookups, windows, imagery)


def daily_place_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    pixel_store: str | None = None,
) -> DataFrame:
    """Write the daily feature table, with the mean reading and band means per location-day."""
    inputs = Inputs(spark, data_dir)
    valid_readings = filter_valid_readings(inputs.readings(), settings.filters)
    imagery = load_imagery(valid_readings, inputs, settings.collections, pixel_store)
    table = StoredTable(spark, resolve_output_folder(spark, output, "daily_features"))
    table.replace(daily_features(inputs.readings(), imagery, settings.filters))
    return table.read()


def stored_daily_features(
    spark: SparkSession, data_dir: str, settings: Settings, daily_table: str | None
) -> DataFrame:
    """Read the daily feature table at ``daily_table``, or build and write it if no path is set."""
    if daily_table:
        return StoredTable(spark, daily_table).read()
    return daily_place_features(spark, data_dir, settings)


def daily_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings, daily_table: str | None
) -> DataFrame:
    """Return each daily feature row once per training or validation window containing its date."""
    daily_rows, windows = run_concurrently(
        spark,
        lambda: stored_daily_features(spark, data_dir, settings, daily_table),
        lambda: find_windows(Inputs(spark, data_dir).readings(), settings.split),
    )
    return assign_windows(daily_rows, windows)


def prediction_grid_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute band means for every AOD grid point and day, including points without a station."""
    inputs = Inputs(spark, data_dir)
    return compute_grid_features(
        inputs.pixels(AOD), AOD, inputs.imagery(settings.collections)
    )


def latest_sample_features(
    spark: SparkSession,
    data_dir: str,
    collections: tuple[Collection, ...] = (AOD, SURFACE, NIGHTLIGHT),
    pixel_store: str | None = None,
) -> DataFrame:
    """As-of join each location-day to the latest prior imagery sample, for forecasting.

    Each location-day has one row per collection, for that collection's primary band.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = [*CELL_COLUMNS, "band"]
    location_days = materialise(_distinct_place_days(inputs))
    imagery = load_imagery(location_days, inputs, collections, pixel_store, ANY_TIME)
    key_structs, samples = [], []
    for collection, pixels in imagery.items():
        band = lit(collection.bands[0]).alias("band")
        key_structs.append(struct(band, *cell_columns(collection.resolution_m)))
        samples.append(extract_primary_band(pixels, collection).select(band, "*"))
    lookups = location_days.select("*", inline(array(*key_structs)))
    candidate_samples = prefilter_by_keys(
        reduce(DataFrame.union, samples), lookups, join_keys, axes=CELL_COLUMNS
    )
    latest_samples = asof_join(lookups, candidate_samples, join_keys)
    return skew_join(lookups, latest_samples, [*join_keys, "day"], "left").select(
        *COORDINATE_COLUMNS,
        "day",
        "band",
        from_epoch_millis(col("sample.time")).alias("sample_time"),
        col("sample.value").alias("sample_value"),
        datediff("day", "sample.day").alias("age_days"),
    )


def weather_at_reading_time(
    spark: SparkSession,
    data_dir: str,
    tolerance_hours: int = 6,
    pixel_store: str | None = None,
) -> DataFrame:
    """Interpolate temperature and wind speed to the timestamp of each clean reading."""
    inputs = Inputs(spark, data_dir)
    cell_exprs = cell_columns(WEATHER.resolution_m)
    readings = clean_readings(
        inputs.readings(), col("measured_at").alias("instant"), *cell_exprs
    )
    margin = Margin(days=math.ceil(tolerance_hours / 24))
    imagery = load_imagery(
        _distinct_place_days(inputs), inputs, [WEATHER], pixel_store, margin
    )
    observations = (
        to_gridded_pixels(imagery[WEATHER], WEATHER)
        .dropna(subset=list(_WEATHER_QUANTITIES.values()))
        .groupBy(*CELL_COLUMNS, from_epoch_millis(col("time")).alias("instant"))
        .agg(*(avg(band).alias(name) for name, band in _WEATHER_QUANTITIES.items()))
    )
    value_columns = list(_WEATHER_QUANTITIES)
    tolerance_micros = tolerance_hours * HOUR_MICROS
    weather = interpolate(
        materialise(readings),
        observations,
        CELL_COLUMNS,
        value_columns,
        tolerance_micros,
    )
    return weather.selectExpr(
        "unique_id", "temperature", "hypot(east, north) AS wind_speed"
    )


def nearest_aod_pixel(
    spark: SparkSession,
    data_dir: str,
    radius_cells: int = 3,
    pixel_store: str | None = None,
) -> DataFrame:
    """Look up AOD per location-day, using the nearest clear cell for cloudy or missing cells."""
    inputs = Inputs(spark, data_dir)
    lookups = _distinct_place_days(inputs)
    imagery = load_imagery(
        lookups, inputs, [AOD], pixel_store, Margin(cells=radius_cells)
    )
    return with_nearest_clear_cell(lookups, imagery[AOD], AOD, radius_cells).selectExpr(
        *COORDINATE_COLUMNS,
        "day",
        "clear.cell_x",
        "clear.cell_y",
        "clear.squared_offset",
        "clear.value AS aod",
    )


def _load_samples(
    lookups: DataFrame,
    inputs: Inputs,
    collections: Sequence[Collection],
    pixel_store: str | None,
) -> DataFrame:
    materialised_lookups = materialise(lookups)
    return sample_pixels(
        materialised_lookups,
        load_imagery(materialised_lookups, inputs, collections, pixel_store),
    )


def _distinct_place_days(inputs: Inputs) -> DataFrame:
    """Return the distinct location-days of the valid readings."""
    return (
        filter_valid_readings(inputs.readings())
        .select(*COORDINATE_COLUMNS, "day")
        .distinct()
    )


def _cohort_place_days(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the distinct location-days of the cohort rows."""
    readings = inputs.readings()
    windows = find_windows(readings, settings.split)
    valid_readings = filter_valid_readings(
        filter_to_window_bounds(readings, windows), settings.filters
    )
    return (
        assign_windows(valid_readings.select(*COORDINATE_COLUMNS, "day"), windows)
        .select(*COORDINATE_COLUMNS, "day")
        .distinct()
    )
