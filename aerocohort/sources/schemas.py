"""Declared schemas of the input tables."""

from aerocohort.settings import Collection

# Schema of a reading without its ID. Also the schema of a feed message's JSON payload.
MEASUREMENT_SCHEMA = """
    date struct<utc: string, local: string>,
    parameter string,
    location string,
    value double,
    unit string,
    city string,
    country string,
    coordinates struct<latitude: double, longitude: double>,
    attribution array<struct<name: string, url: string>>,
    averagingperiod struct<unit: string, value: double>,
    sourcename string,
    sourcetype string,
    mobile string
"""

# Reading columns in a query service's output, all serialised as strings.
TEXT_COLUMNS = (
    "date",
    "parameter",
    "location",
    "value",
    "unit",
    "city",
    "country",
    "coordinates",
    "sourcetype",
    "mobile",
)

# Struct column with the ``first`` and ``last`` month of a reading's date partition, as yyyyMM
# integers such as 202304. It is dropped once a date range filter has been applied.
FOLDER_MONTHS = "_folder_months"

SCHEMAS = {
    "readings": f"unique_id bigint, {MEASUREMENT_SCHEMA}",
    "reading_texts": ", ".join(
        ["unique_id bigint", *(f"{name} string" for name in TEXT_COLUMNS)]
    ),
    "reading_feed": "message_id bigint, unique_id bigint, received_at timestamp, payload string",
    "bucket_files": "path string, modified_at timestamp, body string",
}


def pixel_table_name(collection: Collection) -> str:
    """Return the name of a collection's pixel table."""
    return f"{collection.name}_pixels"


def pixel_schema(collection: Collection) -> str:
    """Return the pixel DDL schema for a collection's bands. ``time`` is in epoch milliseconds."""
    band_fields = ", ".join(f"`{band}` string" for band in collection.bands)
    return f"image_id string, longitude double, latitude double, time bigint, {band_fields}"
