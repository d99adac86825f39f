"""Process the live feed of JSON messages, each containing a new or corrected reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    from_json,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from aerocohort.functions.instants import parse_instant
from aerocohort.operators.cleaning import deduplicate_readings
from aerocohort.operators.joins import LookupTable, prefilter_by_keys, shuffle_join
from aerocohort.operators.parsing import with_columns_evaluated_once
from aerocohort.sources.schemas import FOLDER_MONTHS, MEASUREMENT_SCHEMA
from aerocohort.sources.workspace import materialise

IS_VALID_MESSAGE = "status = 'sound'"
QUARANTINE_COLUMNS = ("message_id", "unique_id", "received_at", "status", "payload")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STATUS_SQL = """
    CASE WHEN _whole IS NOT TRUE THEN 'malformed'
         WHEN value IS NULL THEN 'bad_value'
         WHEN measured_at IS NULL THEN 'bad_date'
         ELSE 'sound' END
"""


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into reading columns, and add ``measured_at`` and ``status``.

    The status reports the first failed check: ``malformed`` if the payload is not exactly one JSON
    object, ``bad_value`` if its value is not a JSON number, or ``bad_date`` if it has no valid
    timestamp. Valid messages get the status ``sound`` and a null payload, as it is no longer needed.
    """
    payload = col("payload")
    reading = from_json(payload, MEASUREMENT_SCHEMA, _STRICT_JSON_OPTIONS)
    return (
        with_columns_evaluated_once(
            messages, {"_reading": reading, "_whole": _is_single_json_object(payload)}
        )
        .select(*messages.columns, "_whole", "_reading.*")
        .withColumn("measured_at", parse_instant(col("date.utc")))
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn("payload", when(~expr(IS_VALID_MESSAGE), payload))
        .drop("_whole")
    )


def _is_single_json_object(payload: Column) -> Column:
    """Check whether the payload is a single JSON object with no trailing content.

    Spark stops parsing after the first value. To detect trailing content, the payload is wrapped in
    an array whose second element must be a sentinel that the payload itself cannot contain.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"end":"'), sentinel, lit('"}]'))
    end_values = from_json(wrapped, "array<struct<end: string>>", _STRICT_JSON_OPTIONS)[
        "end"
    ]
    return payload.rlike(r"^\s*\{") & (array_position(end_values, sentinel) == 2)


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and return those with a valid reading, without deduplicating."""
    return parse_messages(messages).filter(IS_VALID_MESSAGE).drop("payload", "status")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Return invalid parsed messages with their payload and the rejection reason in ``status``."""
    return parsed.filter(f"NOT {IS_VALID_MESSAGE}").select(*QUARANTINE_COLUMNS)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per reading, breaking ties by highest ``message_id``."""
    valid_df = get_valid_messages(messages).drop("measured_at")
    value_columns = [name for name in valid_df.columns if name != "unique_id"]
    latest = max_by(struct(*value_columns), struct("received_at", "message_id"))
    return (
        valid_df.groupBy("unique_id")
        .agg(latest.alias("winner"))
        .select("unique_id", "winner.*")
    )


def apply_corrections(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge the latest valid messages into the raw readings without rewriting the archive."""
    readings = readings.drop(FOLDER_MONTHS)
    latest_df = materialise(get_latest_messages(messages).select(*readings.columns))
    corrected_ids = LookupTable.measure(latest_df.select("unique_id"))
    return corrected_ids.attach(readings, ["unique_id"], "left_anti").unionByName(
        latest_df
    )


def build_initial_archive(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add null message metadata columns for later upserts."""
    return deduplicate_readings(readings).selectExpr(
        "*",
        "'archive' AS origin",
        "timestamp(NULL) AS received_at",
        "bigint(NULL) AS message_id",
    )


def compute_archive_upserts(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the rows to upsert from a message batch into an archive partitioned by ``month``.

    Instead of ``month``, each row has ``old_month``: the partition of the row it replaces, if any.
    Messages that are not newer than the stored version are ignored, so batches can be replayed or
    arrive out of order. Only four columns are read from the archive's files, and a small batch
    shuffles few archive rows.
    """
    latest_df = materialise(get_latest_messages(messages))
    existing_df = prefilter_by_keys(archive, latest_df, ["unique_id"]).selectExpr(
        "unique_id",
        "origin AS _origin",
        "struct(received_at, message_id) AS _holder",
        "month AS old_month",
    )
    return (
        shuffle_join(latest_df, existing_df, ["unique_id"], "left")
        .filter(
            "_holder.message_id IS NULL OR struct(received_at, message_id) > _holder"
        )
        .withColumn("origin", expr("IF(_origin != 'inserted', 'updated', 'inserted')"))
        .select(*archive.drop("month").columns, "old_month")
    )
