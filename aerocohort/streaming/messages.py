"""Streaming tables built from the JSON message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct, unix_micros

from aerocohort.concurrency import parallel_map
from aerocohort.functions.geo import CELL_COLUMNS, COORDINATE_COLUMNS, point_to_cell
from aerocohort.functions.instants import HOUR_MICROS, hour_start, time_bucket_index
from aerocohort.operators.cleaning import filter_valid_coordinates, preprocess
from aerocohort.operators.feed import (
    IS_VALID_MESSAGE,
    QUARANTINE_COLUMNS,
    parse_messages,
    quarantined,
    get_valid_messages,
)
from aerocohort.operators.filters import apply_filters, passes_filters
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.pixels import compute_cell_means
from aerocohort.operators.timelines import merge_intervals
from aerocohort.settings import DEFAULTS, TARGET_POLLUTANT, FilterSettings
from aerocohort.sources.inputs import Imagery
from aerocohort.sources.stored import BatchTable, KeyedTable, TotalsTable
from aerocohort.sources.workspace import materialise
from aerocohort.streaming.base import (
    StreamingTable,
    Sinks,
    deduplicate_stream,
    unchanged,
)


class CleanReadings(StreamingTable):
    """Cleans and deduplicates readings, routing invalid messages to the ``quarantine`` table."""

    _CLEAN = ("message_id", "unique_id", "location", "city", "country", "value")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        filters: FilterSettings = DEFAULTS.filters,
    ) -> None:
        super().__init__(spark, folder)
        self.filters = filters
        self.clean = BatchTable(spark, f"{folder}/clean")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def changes(self, messages: DataFrame) -> DataFrame:
        parsed = parse_messages(messages)
        filtered = parsed.filter(
            ~expr(IS_VALID_MESSAGE) | passes_filters(parsed, self.filters)
        )
        required_cols = [
            *self._CLEAN,
            *QUARANTINE_COLUMNS,
            "parameter",
            "date",
            "coordinates",
        ]
        return deduplicate_stream(
            filtered.select(*dict.fromkeys(required_cols)), "message_id"
        )

    def sinks(self) -> Sinks:
        return {self.clean: self._cleaned, self.quarantine: quarantined}

    def read(self) -> DataFrame:
        return self.clean.read()

    def _cleaned(self, batch: DataFrame) -> DataFrame:
        clean_df = preprocess(batch.filter(IS_VALID_MESSAGE), self.filters)
        return clean_df.select(*self._CLEAN, "timestamp_utc", *COORDINATE_COLUMNS)


class HourlyMeans(StreamingTable):
    """Maintains the hourly mean for each station.

    Late messages are counted but excluded from the mean, and are written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pollutant: str = TARGET_POLLUTANT,
        late_after_hours: int = 48,
    ) -> None:
        super().__init__(spark, folder)
        self.filters = FilterSettings(
            ("pollutant", "extreme", "non_negative"), pollutant
        )
        self.late_after_micros = late_after_hours * HOUR_MICROS
        self.late = BatchTable(spark, f"{folder}/late")
        self.hours = TotalsTable(
            spark,
            f"{folder}/hours",
            key=["location", "hour_start"],
            totals={
                "on_time": "sum",
                "late": "sum",
                "total": "sum",
                "max_value": "max",
            },
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        valid_df = (
            apply_filters(get_valid_messages(messages), self.filters)
            .filter("location IS NOT NULL")
            .select(
                "message_id",
                "unique_id",
                "received_at",
                "location",
                "measured_at",
                "value",
            )
        )
        delay_micros = unix_micros("received_at") - unix_micros("measured_at")
        is_late = delay_micros > self.late_after_micros
        return deduplicate_stream(valid_df, "message_id").withColumns(
            {"hour_start": hour_start(col("measured_at")), "is_late": is_late}
        )

    def sinks(self) -> Sinks:
        return {
            self.hours: lambda batch: batch.selectExpr(
                *self.hours.key,
                "int(NOT is_late) AS on_time",
                "int(is_late) AS late",
                "IF(is_late, NULL, value) AS total",
                "IF(is_late, NULL, value) AS max_value",
            ),
            self.late: lambda batch: batch.filter("is_late").drop(
                "hour_start", "is_late"
            ),
        }

    def read(self) -> DataFrame:
        mean = "try_divide(total, on_time) AS mean_value"
        return self.hours.read().selectExpr(
            *self.hours.key, "on_time", "late", mean, "max_value"
        )


class LatestReadings(StreamingTable):
    """Maintains the latest reading per station and pollutant, ignoring future-dated readings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.latest = KeyedTable(
            spark, f"{folder}/latest", key=["location", "parameter"]
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        # Duplicates cannot change a maximum, so no deduplication state is needed.
        fields = ("measured_at", "value", "unit", "received_at", "message_id")
        latest = max_by(
            struct(*fields), struct("measured_at", "received_at", "message_id")
        )
        return (
            get_valid_messages(messages)
            .filter(
                "location IS NOT NULL AND parameter IS NOT NULL AND measured_at <= received_at"
            )
            .groupBy(*self.latest.key)
            .agg(latest.alias("newest"))
            .select(*self.latest.key, "newest.*")
        )

    def sinks(self) -> Sinks:
        return {self.latest: unchanged}

    def read(self) -> DataFrame:
        return self.latest.read()


class StaticEnrichment(StreamingTable):
    """Enriches each geolocated reading with its grid cell's band means from static collections.

    The per-cell means are computed once, before the first micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, imagery: Imagery) -> None:
        super().__init__(spark, folder)
        self.enriched = BatchTable(spark, f"{folder}/enriched")
        means = [
            compute_cell_means(pixels, collection)
            for collection, pixels in imagery.items()
        ]
        self.means = dict(zip(imagery, parallel_map(spark, LookupTable.store, means)))

    def changes(self, messages: DataFrame) -> DataFrame:
        valid_df = filter_valid_coordinates(get_valid_messages(messages)).select(
            "message_id", *COORDINATE_COLUMNS, "value"
        )
        return deduplicate_stream(valid_df, "message_id")

    def sinks(self) -> Sinks:
        return {self.enriched: self._enrich}

    def read(self) -> DataFrame:
        return self.enriched.read()

    def _enrich(self, df: DataFrame) -> DataFrame:
        for collection, lookup in self.means.items():
            df = df.withColumns(point_to_cell(collection.resolution_m))
            df = (
                lookup.narrowed_to(df, CELL_COLUMNS)
                .attach(df, CELL_COLUMNS)
                .drop(*CELL_COLUMNS)
            )
        return df


class ReportingSessions(StreamingTable):
    """Sessionises each station's messages by inactivity gap. Late data may merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 3) -> None:
        super().__init__(spark, folder)
        self.gap_micros = gap_hours * HOUR_MICROS
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", ["location", "first_at", "last_at"]
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        valid_df = get_valid_messages(messages).filter("location IS NOT NULL")
        return deduplicate_stream(
            valid_df.select("message_id", "location", "measured_at"), "message_id"
        )

    def sinks(self) -> Sinks:
        return {self.sessions: self._renewed_sessions}

    def read(self) -> DataFrame:
        return merge_intervals(self._current(), self.gap_micros)

    def _current(self) -> DataFrame:
        """Read sessions, skipping the zero-message tombstones of those merged into longer ones."""
        return self.sessions.read().filter("messages > 0")

    def _renewed_sessions(self, batch: DataFrame) -> DataFrame:
        """Return upserts and tombstones for only the sessions a batch starts, extends or merges.

        Messages in the same gap-sized time bucket always share a session, so they are aggregated
        per bucket first. This bounds the row count of even the hottest station by the time range.
        """
        intervals = materialise(
            batch.groupBy(
                "location", time_bucket_index(col("measured_at"), self.gap_micros)
            )
            .agg(
                expr("min(measured_at) AS first_at"),
                expr("max(measured_at) AS last_at"),
                expr("count(*) AS messages"),
            )
            .select("location", "first_at", "last_at", "messages")
        )
        stored = (
            self._stored_near(intervals)
            if self.sessions.exists()
            else intervals.filter("false")
        )
        merged = merge_intervals(intervals.unionByName(stored), self.gap_micros).select(
            *intervals.columns
        )
        return (
            merged.join(
                stored.withColumnRenamed("messages", "before"),
                self.sessions.key,
                "full",
            )
            .filter("messages IS DISTINCT FROM before")
            .selectExpr(*self.sessions.key, "zeroifnull(messages) AS messages")
            .sortWithinPartitions("first_at")
        )

    def _stored_near(self, intervals: DataFrame) -> DataFrame:
        """Read these stations' sessions within one gap of the intervals' overall time range.

        Files outside that range are skipped.
        """
        bounds = (
            "nvl(unix_micros(min(first_at)), 0)",
            "nvl(unix_micros(max(last_at)), 0)",
        )
        start, end = intervals.selectExpr(*bounds).first()
        return (
            self._current()
            .filter(f"last_at >= timestamp_micros({start - self.gap_micros})")
            .filter(f"first_at <= timestamp_micros({end + self.gap_micros})")
            .join(intervals.select("location").distinct(), "location", "left_semi")
        )
