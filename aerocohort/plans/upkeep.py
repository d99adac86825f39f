"""Incremental table updates from batches of readings, corrections and imagery."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide

from aerocohort.concurrency import run_concurrently
from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.functions.instants import (
    DAY_MILLIS,
    from_epoch_millis,
    start_of_day,
    to_year_month,
    parse_instant,
    extract_local_date,
)
from aerocohort.functions.numbers import finite_or_null
from aerocohort.operators.cleaning import (
    deduplicate_readings,
    filter_date_range,
    with_year,
)
from aerocohort.operators.cohorts import (
    COMPARED_COLUMNS,
    ROW_KEY,
    count_cohort_changes,
    select_cohort_readings,
)
from aerocohort.operators.feed import (
    IS_VALID_MESSAGE,
    compute_archive_upserts,
    build_initial_archive,
    parse_messages,
    quarantined,
)
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.sampling import match_pixel_days, build_weighted_lookups
from aerocohort.operators.windows import (
    COHORT_KEY,
    TimeWindow,
    assign_windows,
    windows_from_df,
)
from aerocohort.plans.stages import StudyPipeline
from aerocohort.session import session_settings, estimate_task_count
from aerocohort.settings import AOD, DEFAULTS, Collection, Settings
from aerocohort.sources.files import SharedPath
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.schemas import pixel_schema
from aerocohort.sources.stored import BatchTable, StoredTable, TotalsTable
from aerocohort.sources.workspace import (
    materialise,
    resolve_output_folder,
    create_small_df,
    temporary_tables,
)

_CHANGE_COUNTS = ["added", "removed", "changed", "unchanged", "row_count"]
_FILE_LOAD_PREFIX = "files "

# Keeping one writer open per month partition lets a task skip sorting its rows before writing.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


class ReadingArchive:
    """A table of deduplicated readings into which feed messages are upserted.

    The table is partitioned by measurement month, and a merge rewrites only affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, f"{folder}/archive", partition_by=["month"])

    def open(self, readings: DataFrame) -> None:
        """Initialise the archive from raw readings if it does not exist.

        A single shuffle co-locates duplicates and limits each task to a bounded number of rows
        from a few months.
        """
        if not self.table.exists():
            range_columns = "month", "location", "unique_id"
            partitioned_df = _with_month(readings).repartitionByRange(
                estimate_task_count(readings), *range_columns
            )
            self.table.replace(build_initial_archive(partitioned_df))

    @temporary_tables()
    def merge(self, messages: DataFrame) -> None:
        """Upsert a batch of feed messages. Batches may be replayed or arrive out of order.

        Archive IDs are scanned once. Only partitions with superseded rows are anti-joined.
        """
        archive_df = self.table.read()
        upserts_df = materialise(
            _repartition_by_month(compute_archive_upserts(archive_df, messages))
        )
        delete_months, insert_months = upserts_df.selectExpr(
            "collect_set(old_month)", "collect_set(month)"
        ).first()
        if not insert_months:
            return
        replaced_ids = LookupTable.measure(
            upserts_df.filter("old_month IS NOT NULL").select("unique_id")
        )
        in_delete_months = col("month").isin(delete_months)
        retained_df = replaced_ids.attach(
            archive_df.filter(in_delete_months), ["unique_id"], "left_anti"
        )
        if not replaced_ids.is_small():
            retained_df = retained_df.hint("rebalance", "month")
        merged_df = retained_df.unionByName(
            archive_df.filter(~in_delete_months)
        ).unionByName(upserts_df.drop("old_month"))
        with session_settings(self.table.spark, _CONCURRENT_WRITER_CONF):
            self.table.replace_partitions(merged_df, {*delete_months, *insert_months})

    def readings(self) -> DataFrame:
        """Return the current readings with the raw archive schema."""
        return self.table.read().drop("origin", "received_at", "message_id", "month")


class IncrementalPlaceMeans:
    """Persisted per-place means of a collection's first band, updated from batches of pixels.

    Sums and counts are stored instead of means, so earlier batches are never reread.
    """

    def __init__(
        self, spark: SparkSession, folder: str, collection: Collection = AOD
    ) -> None:
        self.spark = spark
        self.collection = collection
        self.lookups = StoredTable(spark, f"{folder}/{collection.name}_lookups")
        self.totals = TotalsTable(
            spark,
            f"{folder}/{collection.name}_place_totals",
            key=COORDINATE_COLUMNS,
            totals={"samples": "sum", "total": "sum", "latest_time": "max"},
        )

    def open(self, cohorts: DataFrame) -> None:
        """Create the lookup table of places and days to sample if it does not exist."""
        if not self.lookups.exists():
            self.lookups.replace(build_weighted_lookups(cohorts))

    def add(self, batch_id: str, pixels: DataFrame) -> None:
        """Sample a batch of pixels into the totals, skipping batch IDs already processed."""
        if batch_id in self.totals.notes():
            return
        increments_df = match_pixel_days(
            self.lookups.read(), {self.collection: pixels}
        ).selectExpr(
            *COORDINATE_COLUMNS,
            "weight * zeroifnull(count_0) AS samples",
            "weight * sum_0 AS total",
            "latest_time",
        )
        self.totals.add(increments_df, note=batch_id)

    def add_files(
        self, files: Iterable[str], start: float = -math.inf, end: float = math.inf
    ) -> None:
        """Sample pixels from Parquet files within ``[start, end)``, in epoch milliseconds.

        Each batch records its files and time ranges, so processed data is never reread or
        double-counted, even when batches overlap.
        """
        processed_ranges = defaultdict(list)
        for note in self.totals.notes():
            if note.startswith(_FILE_LOAD_PREFIX):
                file_sizes, intervals = json.loads(note.removeprefix(_FILE_LOAD_PREFIX))
                for file, size in file_sizes.items():
                    processed_ranges[file] += [
                        (size, *interval) for interval in intervals
                    ]
        files_by_gaps = defaultdict(dict)
        for file in files:
            size = SharedPath(self.spark, file).size()
            if any(
                size != recorded_size for recorded_size, *_ in processed_ranges[file]
            ):
                raise RuntimeError(
                    f"{file} changed after it was sampled; add new files"
                )
            if gaps := _find_gaps(
                start, end, (interval for _, *interval in processed_ranges[file])
            ):
                files_by_gaps[gaps][file] = size
        for gaps, file_sizes in files_by_gaps.items():
            pixels = self.spark.read.schema(pixel_schema(self.collection)).parquet(
                *file_sizes
            )
            gap_predicate = " OR ".join(_time_range_predicate(*gap) for gap in gaps)
            self.add(
                _FILE_LOAD_PREFIX + json.dumps([file_sizes, gaps]),
                pixels.filter(gap_predicate),
            )

    def read(self) -> DataFrame:
        """Return the sample count, mean and latest sample time for each place."""
        return self.totals.read().select(
            *COORDINATE_COLUMNS,
            "samples",
            try_divide("total", "samples").alias(f"{self.collection.bands[0]}_mean"),
            from_epoch_millis(col("latest_time")).alias("latest_time"),
        )


def feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid feed messages into ``messages`` and invalid ones into ``quarantine``.

    Previously ingested messages are skipped, so reruns are idempotent. Returns every stored
    message with its status and, for valid messages, the main fields of the reading.
    """
    folder = resolve_output_folder(spark, output)
    messages_table = BatchTable(spark, f"{folder}/messages")
    quarantine_table = BatchTable(spark, f"{folder}/quarantine")
    new_messages = Inputs(spark, data_dir).feed().distinct()
    for table in filter(BatchTable.exists, (messages_table, quarantine_table)):
        new_messages = new_messages.join(table.read(), "message_id", "left_anti")
    parsed_df = materialise(parse_messages(new_messages))
    run_concurrently(
        spark,
        lambda: messages_table.add(parsed_df.filter(IS_VALID_MESSAGE).drop("payload")),
        lambda: quarantine_table.add(quarantined(parsed_df)),
    )
    valid_df = messages_table.read().selectExpr(
        "message_id",
        "unique_id",
        "status",
        "measured_at",
        "location",
        "parameter",
        "value",
        "unit",
        "coordinates.longitude AS x",
        "coordinates.latitude AS y",
        "nvl(array_size(attribution), 0) AS credits",
    )
    quarantined_df = quarantine_table.read().select("message_id", "unique_id", "status")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def feed_upsert(
    spark: SparkSession,
    data_dir: str,
    load_ends: Sequence[date] = (date(2024, 6, 16),),
    output: str | None = None,
) -> DataFrame:
    """Upsert new and corrected feed readings into the archive in batches.

    The feed is split into batches by ``received_at``. The first batch is replayed at the end to
    simulate a producer retry, which leaves the archive unchanged.
    """
    inputs = Inputs(spark, data_dir)
    archive = ReadingArchive(spark, resolve_output_folder(spark, output))
    archive.open(inputs.readings())
    batches = _split_into_loads(inputs.feed(), load_ends)
    for batch in (*batches, batches[0]):
        archive.merge(batch)
    return archive.table.read().select(
        "unique_id",
        "origin",
        "message_id",
        col("date.utc").alias("date_utc"),
        "location",
        "parameter",
        finite_or_null(col("value")).alias("value"),
    )


def cohort_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    new_as_of: date = date(2024, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored cohorts from the feed and count the changes in each.

    Missing cohorts are first built from the archive alone. New readings shift every window, so
    the table is fully rebuilt; the old version stays readable until the rebuild completes.
    """
    study = StudyPipeline(spark, data_dir, settings, output)
    if not (study.windows.exists() and study.cohorts.exists()):
        study.run("cohorts")
    old_windows = windows_from_df(study.windows.read())
    old_cohorts = materialise(study.cohorts.read().select(*ROW_KEY, *COMPARED_COLUMNS))
    study.refresh(new_as_of)
    change_counts = count_cohort_changes(old_cohorts, study.cohorts.read())
    labels = _join_cohort_labels(
        spark, old_windows, windows_from_df(study.windows.read())
    )
    return labels.join(change_counts, list(COHORT_KEY), "left").fillna(
        0, _CHANGE_COUNTS
    )


def satellite_features_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    load_ends: Sequence[date] = (date(2023, 1, 1), date(2024, 1, 1)),
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the mean aerosol optical depth for each cohort place.

    Pixel files are processed in batches by time, and the second-to-last batch is replayed to
    simulate a producer retry. A rerun with the same ``output`` reads only new files.
    """
    inputs = Inputs(spark, data_dir)
    means = IncrementalPlaceMeans(spark, resolve_output_folder(spark, output))
    if not means.lookups.exists():
        means.open(
            assign_windows(
                *select_cohort_readings(
                    inputs.readings(), settings, *COORDINATE_COLUMNS
                )
            )
        )
    files = [unquote(file) for file in inputs.pixels(AOD).inputFiles()]
    cutoff_millis = sorted(
        (day - date(1970, 1, 1)).days * DAY_MILLIS for day in load_ends
    )
    batch_ranges = list(pairwise([-math.inf, *cutoff_millis, math.inf]))
    for start, end in (*batch_ranges[:-1], *batch_ranges[-2:]):
        means.add_files(files, start, end)
    if not means.totals.exists():
        means.add("no imagery yet", inputs.pixels(AOD))
    return means.read()


def archive_by_year(
    spark: SparkSession,
    data_dir: str,
    backfill_years: Sequence[int] = (2023,),
    output: str | None = None,
) -> DataFrame:
    """Write deduplicated readings partitioned by year, and summarise them by year and parameter.

    If the archive already exists, only the partitions in ``backfill_years`` are overwritten.
    """
    readings = Inputs(spark, data_dir).readings()
    path = resolve_output_folder(spark, output, "archive_by_year")
    table = StoredTable(spark, path, partition_by=["year"])
    if not table.exists():
        table.replace(with_year(deduplicate_readings(readings)))
    for year in backfill_years:
        year_df = filter_date_range(readings, date(year, 1, 1), date(year + 1, 1, 1))
        table.replace_partitions(with_year(deduplicate_readings(year_df)), [year])
    return (
        table.read()
        .withColumn("measured_at", parse_instant(col("date.utc")))
        .groupBy("year", "parameter")
        .agg(
            expr("count(*) AS reading_count"),
            expr("count(DISTINCT location) AS locations"),
            expr("min(measured_at) AS first_at"),
            expr("max(measured_at) AS last_at"),
        )
    )


def _with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "month", to_year_month(extract_local_date(col("date.utc")))
    )


def _repartition_by_month(readings: DataFrame) -> DataFrame:
    """Add a ``month`` column and rebalance on it so each task writes to few partitions."""
    return _with_month(readings).hint("rebalance", "month")


def _split_into_loads(
    messages: DataFrame, cutoff_dates: Sequence[date]
) -> list[DataFrame]:
    """Split messages into batches by ``received_at``, at the start of each cutoff date."""
    received_at, batches = col("received_at"), []
    for start, end in pairwise([None, *sorted(cutoff_dates), None]):
        at_or_after_start = received_at >= start_of_day(start) if start else lit(True)
        before_end = received_at < start_of_day(end) if end else lit(True)
        batches.append(messages.filter(at_or_after_start & before_end))
    return batches


def _find_gaps(
    start: float, end: float, intervals: Iterable[Sequence[float]]
) -> tuple[tuple[float, float], ...]:
    """Return the subranges of ``[start, end)`` not covered by any of the intervals."""
    gaps = []
    for interval_start, interval_end in [*sorted(intervals), (end, end)]:
        if start < min(interval_start, end):
            gaps.append((start, min(interval_start, end)))
        start = max(start, interval_end)
    return tuple(gaps)


def _time_range_predicate(start: float, end: float) -> str:
    """Build a SQL predicate on the raw ``time`` column so it can be pushed down to the scan."""
    bounds = {">=": start, "<": end}
    conditions = [
        f"time {op} {bound}" for op, bound in bounds.items() if math.isfinite(bound)
    ]
    return " AND ".join(conditions) or "true"


def _join_cohort_labels(
    spark: SparkSession,
    old_windows: Sequence[TimeWindow],
    new_windows: Sequence[TimeWindow],
) -> DataFrame:
    """Return the old and new labels of every cohort in either set of windows."""
    old_labels, new_labels = (
        {window.key: window.label for window in windows}
        for windows in (old_windows, new_windows)
    )
    return create_small_df(
        spark,
        [
            (*key, old_labels.get(key), new_labels.get(key))
            for key in old_labels | new_labels
        ],
        "train_validation_set int, cohort_type string, old_cohort string, new_cohort string",
    )
