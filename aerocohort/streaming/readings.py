"""Streaming tables built from streams of typed readings and pixels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, window

from aerocohort.functions.geo import CELL_COLUMNS, COORDINATE_COLUMNS, point_to_cell
from aerocohort.functions.instants import to_year_month
from aerocohort.operators.cleaning import filter_valid_readings
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.pixels import extract_primary_band
from aerocohort.operators.windows import (
    COHORT_KEY,
    TimeWindow,
    assign_windows,
    filter_to_window_bounds,
)
from aerocohort.settings import AOD, DAILY_LIMIT, DEFAULTS, Collection, FilterSettings
from aerocohort.sources.stored import BatchTable, KeyedTable, TotalsTable
from aerocohort.streaming.base import (
    StreamingTable,
    Sinks,
    deduplicate_stream,
    unchanged,
)


class CohortRouting(StreamingTable):
    """Routes incoming readings to fixed-window cohorts and maintains per-cohort aggregates.

    The readings are written to the ``routed`` table, partitioned by cohort.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Sequence[TimeWindow],
        filters: FilterSettings = DEFAULTS.filters,
    ) -> None:
        super().__init__(spark, folder)
        self.windows = windows
        self.filters = filters
        self.routed = BatchTable(spark, f"{folder}/routed", partition_by=COHORT_KEY)
        self.totals = TotalsTable(
            spark,
            f"{folder}/totals",
            key=[*COHORT_KEY, "cohort"],
            totals={
                "row_count": "sum",
                "value": "sum",
                "first_at": "min",
                "last_at": "max",
            },
        )

    def changes(self, readings: DataFrame) -> DataFrame:
        valid_df = filter_valid_readings(
            filter_to_window_bounds(readings, self.windows), self.filters
        )
        deduped_df = _deduplicate_readings(
            valid_df, "location", "measured_at", "day", "value", *COORDINATE_COLUMNS
        )
        return assign_windows(deduped_df, self.windows, "cohort")

    def sinks(self) -> Sinks:
        return {
            self.routed: unchanged,
            self.totals: lambda batch: batch.selectExpr(
                "*",
                "1 AS row_count",
                "measured_at AS first_at",
                "measured_at AS last_at",
            ),
        }

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *self.totals.key,
            "row_count",
            "value / row_count AS mean_value",
            "first_at",
            "last_at",
        )


class SlidingAlerts(StreamingTable):
    """Flags 24-hour windows, sliding every six hours, in which a station's mean exceeds the limit.

    A late reading may raise or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: float = DAILY_LIMIT,
        min_readings: int = 12,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.min_readings = min_readings
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", key=["location", "window_start"]
        )

    def changes(self, readings: DataFrame) -> DataFrame:
        valid_df = filter_valid_readings(readings.filter("location IS NOT NULL"))
        # Counts never decrease, so a window below min_readings has no alert to retract.
        return (
            _deduplicate_readings(valid_df, "location", "measured_at", "value")
            .groupBy("location", window("measured_at", "24 hours", "6 hours"))
            .agg(
                expr("count(*) AS reading_count"),
                expr("round(avg(value), 6) AS mean_value"),
            )
            .filter(col("reading_count") >= self.min_readings)
            .selectExpr(
                "location",
                "window.start AS window_start",
                "reading_count",
                "mean_value",
            )
            .withColumn("raised", col("mean_value") > self.limit)
        )

    def sinks(self) -> Sinks:
        return {self.alerts: unchanged}

    def read(self) -> DataFrame:
        return self.alerts.read().filter("raised").drop("raised")


class PixelMatches(StreamingTable):
    """Joins each reading to its cell's primary band mean, regardless of which side arrives first.

    A stream-stream join would pair every reading with every pixel in its cell and keep them all
    in state. Instead, readings and pixel aggregates per cell and day are stored in monthly
    partitions. Each micro-batch reads only the affected days and updates only the affected cells.
    """

    _KEY = (*CELL_COLUMNS, "day")

    def __init__(
        self, spark: SparkSession, folder: str, collection: Collection = AOD
    ) -> None:
        super().__init__(spark, folder)
        if collection.period_days is None:
            raise ValueError(
                f"Collection {collection.name} is static; it has no stream of pixels"
            )
        self.collection = collection
        self.readings = BatchTable(spark, f"{folder}/readings", partition_by=["month"])
        self.pixels = TotalsTable(
            spark,
            f"{folder}/pixels",
            key=[*self._KEY, "month"],
            totals={"samples": "sum", "value": "sum"},
            partition_by=["month"],
        )
        self.matches = KeyedTable(spark, f"{folder}/matches", key=["unique_id"])

    def changes(self, readings: DataFrame, pixels: DataFrame) -> DataFrame:
        gridded_df = filter_valid_readings(readings).withColumns(
            point_to_cell(self.collection.resolution_m)
        )
        reading_events = _deduplicate_readings(
            gridded_df, *self._KEY, "value"
        ).withColumn("is_pixel", lit(False))
        # Explode each pixel into one row per reading day that it can match.
        day_expr = f"explode(sequence(date_sub(day, {self.collection.period_days - 1}), day)) AS day"
        pixel_events = extract_primary_band(pixels, self.collection).selectExpr(
            *CELL_COLUMNS, day_expr, "value", "true AS is_pixel"
        )
        events = reading_events.unionByName(pixel_events, allowMissingColumns=True)
        return events.withColumn("month", to_year_month(col("day")))

    def sinks(self) -> Sinks:
        return {
            self.readings: lambda batch: (
                batch.filter("NOT is_pixel").drop("is_pixel").hint("rebalance", "month")
            ),
            self.pixels: lambda batch: batch.filter("is_pixel").withColumn(
                "samples", lit(1)
            ),
            self.matches: self._renewed_matches,
        }

    def read(self) -> DataFrame:
        return self.matches.read()

    def _renewed_matches(self, batch: DataFrame) -> DataFrame:
        join_keys = list(self._KEY)
        # Safe to collect: the number of distinct months and days is bounded by the date range.
        months, days = batch.selectExpr(
            "collect_set(month)", "collect_set(unix_date(day))"
        ).first()
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in days) or "NULL"
        date_filter = col("month").isin(months) & expr(f"day IN ({dates_sql})")
        means = (
            self.pixels.read()
            .filter(date_filter)
            .join(batch.select(*join_keys).distinct(), join_keys, "left_semi")
            .selectExpr(
                *join_keys,
                "samples",
                f"value / samples AS `{self.collection.bands[0]}_mean`",
            )
        )
        readings = self.readings.read().filter(date_filter).drop("month")
        return (
            LookupTable.store(means)
            .attach(readings, join_keys, "inner")
            .drop(*join_keys)
        )


def _deduplicate_readings(valid_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``unique_id`` and the given columns, and deduplicate the stream on ``unique_id``."""
    return deduplicate_stream(valid_df.select("unique_id", *columns), "unique_id")
