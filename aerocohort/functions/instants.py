"""Parse, truncate and format timestamps, always in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    month,
    pmod,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
    year,
    zeroifnull,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
DAY_MILLIS = DAY_MICROS // 1000

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
UTC_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"Z\z"
LOCAL_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d:[0-5]\d)\z"

# Larger epoch millisecond values overflow Spark's microsecond timestamps.
MAX_MILLIS = 2**63 // 1000


def is_instant(text: Column) -> Column:
    """Whether text like ``2023-04-05T06:00:00.000Z`` names a real date and time."""
    return extract_local_date(text).isNotNull() & text.rlike(UTC_TIMESTAMP_PATTERN)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z``, returning null for any other string."""
    return when(text.rlike(UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_local_instant(text: Column) -> Column:
    """Parse like :func:`parse_instant`, but also accept a UTC offset such as ``+05:30``."""
    return when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def extract_local_date(text: Column) -> Column:
    """Extract the local date from an ISO-8601 string, ignoring its UTC offset."""
    return text.try_cast("date")


def extract_local_hour(text: Column) -> Column:
    """Extract the local hour from an ISO-8601 string, ignoring its UTC offset."""
    return substring(text, 12, 2).try_cast("int")


def to_year_month(day: Column) -> Column:
    """Convert a date to an integer partition key such as 202304, or 0 if the date is null."""
    return zeroifnull(year(day) * 100 + month(day))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def time_bucket_index(timestamp: Column, bucket_micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    bucket_width = lit(bucket_micros)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_width), bucket_width
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_micros(time_bucket_index(timestamp, HOUR_MICROS) * HOUR_MICROS)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return when(millis.between(-MAX_MILLIS, MAX_MILLIS), timestamp_millis(millis))


def day_of_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / DAY_MILLIS).try_cast("int"))


def format_utc(text: Column) -> Column:
    """Rewrite the text of an instant with six decimals: ``2023-04-05T06:00:00.000000Z``."""
    fraction = rpad(substring(text, 21, length(text) - 21), 6, "0")
    return concat(substring(text, 1, 19), lit("."), fraction, lit("Z"))


def format_with_offset(timestamp: Column) -> Column:
    """Format a timestamp with second precision and a zero offset: ``2023-04-05T06:00:00+0000``."""
    return concat(
        format_iso_datetime(epoch_to_utc_datetime(unix_seconds(timestamp), "second")),
        lit("+0000"),
    )


def epoch_to_utc_datetime(epoch_time: Column, unit: str) -> Column:
    """Convert an epoch time in the given unit to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(unit, epoch_time, lit("1970-01-01").cast("timestamp_ntz"))


def format_iso_datetime(timestamp_ntz: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``2023-04-05T06:00:00``, plus any fractional seconds."""
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))
