"""Jobs that filter and clean readings, as a full pipeline or as individual steps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.functions.instants import parse_instant, parse_local_instant
from aerocohort.operators import cleaning
from aerocohort.operators.filters import apply_filters, numeric_value
from aerocohort.operators.parsing import parse_readings
from aerocohort.operators.windows import filter_as_of
from aerocohort.settings import (
    ARCHIVE_END_DATE,
    ARCHIVE_START_DATE,
    DEFAULTS,
    TARGET_POLLUTANT,
    FilterSettings,
    Settings,
)
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import resolve_output_folder

# A study of all particle sizes in three cities, with the extreme-value filter disabled.
REGIONAL_STUDY = Settings(
    filters=FilterSettings(
        enabled=("pollutant", "coordinates", "non_negative", "countries", "cities"),
        pollutant="pm",
        countries=("XA", "XB"),
        cities=("Tavrenmoor", "Élzuvane", "Korvassel"),
    )
)

PREPROCESSED_COLUMNS = (
    "unique_id",
    "parameter",
    "location",
    "value",
    "city",
    "country",
    "sourcetype",
    "mobile",
    "timestamp_utc",
    "timestamp_local",
    *COORDINATE_COLUMNS,
)


def preprocess(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the archived readings for all dates, without a shuffle. Duplicates are kept."""
    readings = Inputs(spark, data_dir).readings()
    return cleaning.preprocess(readings, settings.filters).select(*PREPROCESSED_COLUMNS)


def preprocess_text_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the text readings and log how many rows each step drops. Duplicates are kept."""
    raw_df = Inputs(spark, data_dir).reading_texts()
    cleaning.log_cleaning_counts(raw_df, settings.filters)
    return cleaning.preprocess(raw_df, settings.filters).select(*PREPROCESSED_COLUMNS)


def filter_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the text readings remaining after each filter and after coordinate validation."""
    raw_df = Inputs(spark, data_dir).reading_texts()
    return cleaning.cleaning_counts(raw_df, settings.filters, dates=False)


def clean_and_count(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write cleaned text readings to ``clean_texts`` and return ``filter_counts``, in one scan."""
    raw_df = Inputs(spark, data_dir).reading_texts()
    metrics = cleaning.CleaningMetrics(raw_df, settings.filters, dates=False)
    cleaned_df = cleaning.preprocess(metrics.readings, settings.filters).select(
        *PREPROCESSED_COLUMNS
    )
    StoredTable(spark, resolve_output_folder(spark, output, "clean_texts")).replace(
        cleaned_df
    )
    return metrics.counts()


def filter_chain_options(
    spark: SparkSession, data_dir: str, settings: Settings = REGIONAL_STUDY
) -> DataFrame:
    """Apply the enabled filters to the text readings, without further validation."""
    filtered_df = apply_filters(
        Inputs(spark, data_dir).reading_texts(), settings.filters
    )
    value = numeric_value(filtered_df).alias("value")
    return filtered_df.select(
        "unique_id", "parameter", value, "coordinates", "country", "city"
    )


def filter_countries(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("XA", "XC")
) -> DataFrame:
    """Keep the readings whose country list contains any of the given countries."""
    filters = FilterSettings(enabled=("countries",), countries=tuple(countries))
    filtered_df = apply_filters(Inputs(spark, data_dir).readings(), filters)
    return filtered_df.select("unique_id", "location", "parameter", "country")


def filter_cities(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = ("Tavrenmoor", "Élzuvane"),
) -> DataFrame:
    """Keep the readings whose city list contains any of the given cities."""
    filters = FilterSettings(enabled=("cities",), cities=tuple(cities))
    filtered_df = apply_filters(Inputs(spark, data_dir).readings(), filters)
    return filtered_df.select("unique_id", "location", "parameter", "city")


def filter_pollutant(
    spark: SparkSession, data_dir: str, pollutant: str = TARGET_POLLUTANT
) -> DataFrame:
    """Keep the text readings whose parameter contains the pollutant's name."""
    filters = FilterSettings(enabled=("pollutant",), pollutant=pollutant)
    return apply_filters(Inputs(spark, data_dir).reading_texts(), filters)


def filter_no_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the text readings with missing coordinates."""
    filters = FilterSettings(enabled=("coordinates",))
    return apply_filters(Inputs(spark, data_dir).reading_texts(), filters)


def filter_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the text readings with a numeric value at or below the extreme-value threshold."""
    filters = FilterSettings(enabled=("extreme",))
    return apply_filters(Inputs(spark, data_dir).reading_texts(), filters)


def filter_non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the text readings with a non-negative numeric value, which excludes error codes."""
    filters = FilterSettings(enabled=("non_negative",))
    return apply_filters(Inputs(spark, data_dir).reading_texts(), filters)


def date_range_predicate(
    spark: SparkSession,
    data_dir: str,
    start: date = ARCHIVE_START_DATE,
    end: date = ARCHIVE_END_DATE,
) -> DataFrame:
    """Keep the readings dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    filtered_df = cleaning.filter_date_range(
        Inputs(spark, data_dir).readings(), start, end
    )
    return cleaning.filter_valid_timestamps(filtered_df).select(
        "unique_id", "location", "parameter", "measured_at"
    )


def date_cap_predicate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the split pollutant's readings up to the as-of date, which determine the windows."""
    split = settings.split
    filtered_df = filter_as_of(
        Inputs(spark, data_dir).readings(), [split.pollutant], split.as_of
    )
    return filtered_df.select("unique_id", "location", "measured_at")


def null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields in the text readings with ``{}``."""
    return cleaning.fill_missing_text(Inputs(spark, data_dir).reading_texts())


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived reading's UTC and local timestamps; malformed values become null."""
    readings = Inputs(spark, data_dir).readings()
    return readings.select(
        "unique_id",
        parse_instant(col("date.utc")).alias("utc_instant"),
        parse_local_instant(col("date.local")).alias("local_instant"),
    )


def get_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract UTC and local timestamps from text readings, dropping rows with no valid date."""
    valid_df = cleaning.filter_valid_timestamps(
        _parse_column_with_text(spark, data_dir, "date")
    )
    return cleaning.with_timestamps(valid_df).selectExpr(
        "unique_id", "text AS date", "timestamp_utc", "timestamp_local"
    )


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse longitude and latitude from each text reading; malformed values become null."""
    parsed_df = cleaning.with_coordinates(
        _parse_column_with_text(spark, data_dir, "coordinates")
    )
    return parsed_df.selectExpr("unique_id", "text AS coordinates", *COORDINATE_COLUMNS)


def validate_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the archived readings whose longitude and latitude are both finite numbers."""
    valid_df = cleaning.filter_valid_coordinates(Inputs(spark, data_dir).readings())
    return valid_df.select("unique_id", "location", *COORDINATE_COLUMNS)


def add_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each archived reading's timestamp."""
    return cleaning.with_year(Inputs(spark, data_dir).readings()).select(
        "unique_id", "year"
    )


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived readings that were delivered more than once."""
    readings = Inputs(spark, data_dir).readings()
    date_utc = col("date.utc").alias("date_utc")
    return cleaning.deduplicate_readings(
        readings, date_utc, "location", "parameter", "sourcename"
    )


def _parse_column_with_text(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    """Parse one column of the text readings, keeping the raw string as ``text``."""
    raw_df = Inputs(spark, data_dir).reading_texts()
    return parse_readings(raw_df.select("unique_id", column, col(column).alias("text")))
