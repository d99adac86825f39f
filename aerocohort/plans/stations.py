"""Pollutant concentration time series for stations and cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    when,
    year,
)

from aerocohort.functions.instants import (
    hour_start,
    parse_local_instant,
    extract_local_date,
)
from aerocohort.functions.lists import list_entries
from aerocohort.operators.cleaning import (
    deduplicate_readings,
    filter_valid_timestamps,
    get_station_readings,
)
from aerocohort.operators.filters import apply_filters
from aerocohort.operators.joins import skew_join
from aerocohort.operators.timelines import compute_trailing_levels
from aerocohort.settings import DAILY_LIMIT, FilterSettings
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise

MASS_UNITS = ("µg/m³", "ug/m3")
PARTICULATE_POLLUTANTS = ("pm25", "pm10")

# Conversion factors from parts per million to micrograms per cubic metre for each gas.
MICROGRAMS_PER_PPM = {"no2": 1882, "o3": 1963, "so2": 2620, "co": 1146}


def city_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean concentration per local calendar day, weighting stations equally."""
    local_timestamp = col("date.local")
    city_readings = (
        Inputs(spark, data_dir)
        .readings()
        .filter("startswith(city, '[') AND endswith(city, ']')")
        .filter(parse_local_instant(local_timestamp).isNotNull())
    )
    cities = array_remove(array_distinct(list_entries(col("city"))), "")
    return (
        get_station_readings(
            city_readings,
            "city",
            extract_local_date(local_timestamp).alias("local_day"),
        )
        .withColumn("city_name", explode(cities))
        .groupBy("city_name", "local_day", "location")
        .agg(expr("count(*) AS readings"), expr("avg(value) AS level"))
        .groupBy("city_name", "local_day")
        .agg(
            expr("sum(readings) AS reading_count"),
            expr("count(*) AS stations"),
            expr("avg(level) AS mean_value"),
            expr("max(level) AS max_station_value"),
        )
    )


def trailing_station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean reading to its station's previous and trailing 24-hour concentrations."""
    readings = materialise(
        get_station_readings(Inputs(spark, data_dir).readings(), "measured_at")
    )
    join_keys = ["measured_at", "location"]
    return skew_join(
        readings.drop("value"), compute_trailing_levels(readings), join_keys
    ).drop(*join_keys)


def hourly_pollutant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's hourly means into one column per pollutant, in µg/m³."""
    pollutants = (*PARTICULATE_POLLUTANTS, *MICROGRAMS_PER_PPM)
    parameter = col("parameter")
    unit = col("unit")
    factor = when(unit.isin(*MASS_UNITS), 1)
    for gas, micrograms in MICROGRAMS_PER_PPM.items():
        factor = factor.when((unit == "ppm") & (parameter == gas), micrograms)
    non_negative_readings = apply_filters(
        Inputs(spark, data_dir).readings(), FilterSettings(("non_negative",))
    )
    valid_readings = non_negative_readings.filter(
        isnotnull("location") & parameter.isin(*pollutants) & (factor > 0)
    )
    readings = deduplicate_readings(
        filter_valid_timestamps(valid_readings),
        "location",
        hour_start(col("measured_at")).alias("hour_start"),
        "parameter",
        (col("value") * factor).alias("value"),
    )
    return readings.groupBy("location", "hour_start").agg(
        expr("count(*) AS reading_count"),
        *(
            expr(f"avg(IF(parameter = '{name}', value, NULL)) AS {name}")
            for name in pollutants
        ),
    )


def pollution_episodes(
    spark: SparkSession, data_dir: str, limit: float = DAILY_LIMIT, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days on which a station's daily mean exceeds the limit.

    Readings are averaged per day first, so each station's window partition has at most one row per day.
    """
    episode_key = (
        "date_sub(day, row_number() OVER (PARTITION BY location ORDER BY day))"
    )
    return (
        _compute_daily_means(Inputs(spark, data_dir))
        .filter(col("level") > limit)
        .withColumn("episode", expr(episode_key))
        .groupBy("location", "episode")
        .agg(
            expr("min(day) AS start_day"),
            expr("max(day) AS end_day"),
            expr("int(count(*)) AS day_count"),
            expr("avg(level) AS mean_level"),
            expr("max(level) AS peak_level"),
            expr("min_by(day, struct(-level, day)) AS peak_day"),
        )
        .filter(col("day_count") >= min_days)
        .drop("episode")
    )


def annual_station_statistics(
    spark: SparkSession, data_dir: str, limit: float = DAILY_LIMIT
) -> DataFrame:
    """Compute the annual station statistics used in air-quality standards, weighting days equally.

    ``completeness`` is the fraction of the year's days with a reading, and ``p98_level`` is the
    nearest-rank 98th percentile of the daily means. Each group collects at most 366 values.
    """
    return (
        _compute_daily_means(Inputs(spark, data_dir))
        .withColumn("year", year("day"))
        .groupBy("location", "year")
        .agg(
            expr("count(*) AS days"),
            expr("count(*) / dayofyear(make_date(year, 12, 31)) AS completeness"),
            expr("avg(level) AS mean_level"),
            expr(
                "sort_array(collect_list(level))[int(ceil(0.98 * count(*))) - 1] AS p98_level"
            ),
            count_if(col("level") > limit).alias("polluted_days"),
        )
    )


def _compute_daily_means(inputs: Inputs) -> DataFrame:
    """Compute daily station means, rounded so summation order cannot affect threshold checks."""
    readings = get_station_readings(inputs.readings(), "day")
    return readings.groupBy("location", "day").agg(
        expr("round(avg(value), 6) AS level")
    )
