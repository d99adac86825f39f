"""The three stages of the study pipeline: time windows, cohorts and the model table."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, unix_micros

from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.functions.instants import (
    format_utc,
    format_iso_datetime,
    epoch_to_utc_datetime,
    extract_local_date,
)
from aerocohort.operators.cleaning import reporting
from aerocohort.operators.cohorts import (
    ROW_KEY,
    build_cohorts,
    clean_and_deduplicate,
    select_cohort_readings,
    fill_missing_windows,
    warn_on_empty_windows,
)
from aerocohort.operators.features import (
    build_model_table,
    build_model_table_from,
    place_features,
)
from aerocohort.operators.feed import apply_corrections
from aerocohort.operators.increments import (
    held_readings,
    lacking_readings,
    not_yet_held,
)
from aerocohort.operators.windows import (
    COHORT_KEY,
    TimeWindow,
    assign_windows,
    find_windows,
    find_date_bounds,
    filter_to_window_bounds,
    build_windows,
    windows_to_df,
    windows_from_df,
)
from aerocohort.settings import DEFAULTS, Settings, SplitSettings
from aerocohort.sources.database import Database
from aerocohort.sources.files import SharedPath
from aerocohort.sources.inputs import Inputs, ReadingSource
from aerocohort.sources.pixel_store import PixelStore, load_imagery, imagery_version
from aerocohort.sources.sampled_days import SampledDays
from aerocohort.sources.stored import BatchTable, StoredTable
from aerocohort.sources.workspace import (
    materialise,
    resolve_output_folder,
    create_small_df,
    temporary_tables,
)

log = logging.getLogger(__name__)

STAGES = ("windows", "cohorts", "features")

# Flat columns of the cohort table, which also stores the nested raw columns and each row's day.
COHORT_COLUMNS = (
    *ROW_KEY,
    "cohort",
    "parameter",
    "location",
    "value",
    "unit",
    "city",
    "country",
    "sourcename",
    "sourcetype",
    "mobile",
    "timestamp_utc",
    "timestamp_local",
    *COORDINATE_COLUMNS,
)


class StudyPipeline:
    """The stages of one study, each storing a table in the output folder for the next to read.

    With a ``pixel_store``, the features are sampled from there and not from the raw pixels, and a
    later run samples only the place-days and scenes that are new. If the study ``keeps_counts``,
    each scan for cohorts adds a batch to the table ``cleaning_counts``, with the rows that every
    cleaning step has left.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        output: str | None = None,
        source: ReadingSource | None = None,
        pixel_store: str | None = None,
        keeps_counts: bool = False,
    ) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, data_dir, source)
        self.settings = settings
        self.pixel_store = pixel_store
        self.folder = resolve_output_folder(spark, output)
        self.windows, self.cohorts, self.last_refresh, self.input_files = (
            StoredTable(spark, f"{self.folder}/{name}", group="cohorts")
            for name in ("windows", "cohorts", "last_refresh", "input_files")
        )
        self.features = StoredTable(spark, f"{self.folder}/features")
        self.counts = (
            BatchTable(spark, f"{self.folder}/cleaning_counts")
            if keeps_counts
            else None
        )

    def run(self, stage: str = STAGES[-1], resume: bool = True) -> list[str]:
        """Run a stage and its upstream stages, and return the names of those not skipped.

        With ``resume``, a stage is skipped if its table was built with the same settings from the
        current upstream table. New files in a readings folder are added to the stored cohorts
        incrementally, while a modified or deleted file triggers a full rebuild. Features are also
        rebuilt when their imagery changes.
        """
        if stage not in STAGES:
            raise ValueError(f"Unknown stage {stage!r}; choose from {list(STAGES)}")
        self.inputs.check_schemas(
            self.settings.collections
            if stage == "features" and not self.pixel_store
            else ()
        )
        executed_stages = (
            self._follow_files(stage) if resume and self._is_finished("windows") else []
        )
        steps = (self._store_windows, self._store_cohorts, self._store_features)
        for name, run_step in zip(STAGES[: STAGES.index(stage) + 1], steps):
            if not (resume and self._is_finished(name)):
                run_step()
                executed_stages.append(name)
            elif name not in executed_stages:
                log.info("Stage %s is already finished", name)
        return executed_stages

    def refresh(self, as_of: date) -> None:
        """Rebuild windows and cohorts in one commit, applying feed corrections to the archive.

        Later runs use the corrected readings and the new as-of date, so they reuse these two
        stages and rebuild the features.
        """
        settings = self.settings
        commit = self.cohorts.new_commit()
        split = replace(settings.split, as_of=as_of)
        readings = apply_corrections(self.inputs.readings(), self.inputs.feed())
        windows = find_windows(readings, split)
        as_of_dates = create_small_df(
            self.spark, [(settings.split.as_of, as_of)], "was date, as_of date"
        )
        fingerprint = _stage_fingerprint(
            (self.inputs.folder, self.inputs.source), split
        )
        cohorts = build_cohorts(readings, windows, settings.filters)
        self.last_refresh.draft(commit, as_of_dates)
        self.windows.draft(commit, windows_to_df(self.spark, windows), fingerprint)
        self.cohorts.draft(
            commit, cohorts, _stage_fingerprint(commit.version, settings.filters)
        )
        commit.publish()

    def store_cohorts(
        self, windows: Sequence[TimeWindow], fingerprint: str = ""
    ) -> DataFrame:
        """Overwrite the cohort table and return its rows.

        Logs the number of rows dropped by each cleaning step and any empty windows.
        """
        filters = self.settings.filters
        with reporting(
            filter_to_window_bounds(self._readings(), windows), filters, self.counts
        ) as readings:
            self.cohorts.replace(build_cohorts(readings, windows, filters), fingerprint)
        stored_cohorts = self.cohorts.read()
        warn_on_empty_windows(stored_cohorts, windows)
        return stored_cohorts

    def summary(self) -> DataFrame:
        """Return one row of cohort and feature statistics per stored window."""
        features = self.features.read()
        mean_columns = self.settings.band_means
        is_complete = " AND ".join(f"`{column}` IS NOT NULL" for column in mean_columns)
        aod = (
            "optical_depth_047_mean"
            if "optical_depth_047_mean" in mean_columns
            else "double(NULL)"
        )
        feature_stats = features.groupBy(*COHORT_KEY).agg(
            expr("count(*) AS feature_rows"),
            expr("count(DISTINCT x, y) AS places"),
            expr(f"count_if({is_complete}) AS complete_rows"),
            expr("avg(value) AS mean_value"),
            expr(f"avg({aod}) AS mean_aod"),
        )
        cohort_counts = (
            self.cohorts.read()
            .groupBy(*COHORT_KEY)
            .agg(expr("count(*) AS cohort_rows"))
        )
        return fill_missing_windows(
            cohort_counts.join(feature_stats, list(COHORT_KEY), "full"),
            windows_from_df(self.windows.read()),
            counts=["cohort_rows", "feature_rows", "places", "complete_rows"],
        ).drop("pollutant", "cohort")

    def find_windows(self) -> list[TimeWindow]:
        """Compute the time windows from the study's current readings."""
        return build_windows(self.spark, self._outer_days(), self._split())

    def _outer_days(self) -> list[date]:
        return find_date_bounds(
            self._readings(), self._split(), self.inputs.reading_months()
        )

    def _readings(self) -> DataFrame:
        if self.last_refresh.exists():
            return apply_corrections(self.inputs.readings(), self.inputs.feed())
        return self.inputs.readings()

    def _split(self) -> SplitSettings:
        """Return the split settings, applying any as-of date override from the last refresh."""
        split = self.settings.split
        as_of_overrides = (
            dict(self.last_refresh.read().collect())
            if self.last_refresh.exists()
            else {}
        )
        return replace(split, as_of=as_of_overrides.get(split.as_of, split.as_of))

    def _mark(self, stage: str) -> str:
        """Return the fingerprint of a stage's current inputs and settings."""
        settings = self.settings
        if stage == "windows":
            return _stage_fingerprint(
                (self.inputs.folder, self.inputs.source), self._split()
            )
        if stage == "cohorts":
            return _stage_fingerprint(self.windows.version(), settings.filters)
        imagery = imagery_version(self.inputs, settings.collections, self.pixel_store)
        upstream = self.cohorts.version(), self.input_files.version(), imagery
        return _stage_fingerprint(upstream, (settings.features, settings.collections))

    def _is_finished(self, stage: str) -> bool:
        table = (self.windows, self.cohorts, self.features)[STAGES.index(stage)]
        return table.note() == self._mark(stage)

    def _store_windows(self) -> None:
        """Write the windows, along with the input file manifest and its date bounds."""
        files = self.inputs.reading_files()
        split = self._split()
        commit = self.windows.new_commit()
        date_bounds = self._outer_days()
        windows = build_windows(self.spark, date_bounds, split)
        self.windows.draft(
            commit, windows_to_df(self.spark, windows), self._mark("windows")
        )
        if files is not None:
            self.input_files.draft(commit, files, " ".join(map(str, date_bounds)))
        commit.publish()

    def _store_cohorts(self) -> None:
        self.store_cohorts(windows_from_df(self.windows.read()), self._mark("cohorts"))

    def _store_features(self) -> None:
        # Compute the fingerprint first so the next run detects imagery that arrives during this one.
        fingerprint = self._mark("features")
        cohorts = self.cohorts.read()
        settings = self.settings
        collections = settings.collections
        if self.pixel_store:
            store = PixelStore(self.spark, self.pixel_store)
            compute_means = partial(
                SampledDays(store, collections, self.folder).place_means, cohorts
            )
        else:
            compute_means = partial(
                place_features, cohorts, self.inputs.imagery(collections)
            )
        model_table = build_model_table_from(
            cohorts, compute_means, collections, settings.features
        )
        self.features.replace(model_table, fingerprint)

    def _follow_files(self, stage: str) -> list[str]:
        """Process changes to the readings files and return the names of the updated stages."""
        if (files := self.inputs.reading_files()) is None:
            return []
        if self.input_files.exists():
            processed_files = self.input_files.read()
            new_paths = [
                file.path for file in files.subtract(processed_files).collect()
            ]
            is_append_only = processed_files.subtract(files).isEmpty()
            if is_append_only and not new_paths:
                return []
            supports_incremental = stage != "windows" and not self.last_refresh.exists()
            if is_append_only and supports_incremental and self._is_finished("cohorts"):
                return self._add_files(new_paths, files)
        self._store_windows()
        return ["windows"]

    @temporary_tables()
    def _add_files(self, paths: Sequence[str], files: DataFrame) -> list[str]:
        """Update the cohorts incrementally for new files and save the manifest in the same commit."""
        log.info("Adding %d new files to the cohorts", len(paths))
        split = self.settings.split
        filters = self.settings.filters
        incoming_readings = self.inputs.readings(paths)
        stored_cohorts = self.cohorts.read()
        previous_bounds = map(date.fromisoformat, self.input_files.note().split())
        date_bounds = sorted(
            [*previous_bounds, *find_date_bounds(incoming_readings, split)]
        )
        old_windows = windows_from_df(self.windows.read())
        new_windows = build_windows(self.spark, date_bounds, split)
        missing_readings = lacking_readings(
            self._readings(), incoming_readings, old_windows, new_windows
        )
        with reporting(missing_readings, filters, self.counts) as readings:
            new_readings = not_yet_held(
                materialise(clean_and_deduplicate(readings, filters)), stored_cohorts
            )

        commit = self.cohorts.new_commit()
        if new_windows == old_windows:
            self.cohorts.draft_addition(
                commit, assign_windows(new_readings, new_windows, "cohort")
            )
        else:
            cohorts = assign_windows(
                held_readings(stored_cohorts).unionByName(new_readings),
                new_windows,
                "cohort",
            )
            self.windows.draft(
                commit, windows_to_df(self.spark, new_windows), self._mark("windows")
            )
            self.cohorts.draft(
                commit, cohorts, _stage_fingerprint(commit.version, filters)
            )
        self.input_files.draft(
            commit, files, " ".join(map(str, date_bounds[:1] + date_bounds[-1:]))
        )
        commit.publish()
        warn_on_empty_windows(self.cohorts.read(), new_windows)
        return ["cohorts"] if new_windows == old_windows else ["windows", "cohorts"]


def _stage_fingerprint(upstream: object, stage_settings: object) -> str:
    """Hash a stage's upstream inputs and settings."""
    return hashlib.sha256(repr((upstream, stage_settings)).encode()).hexdigest()


def read_cohorts(
    spark: SparkSession,
    table: str,
    database: Database | None = None,
    split_on: str | None = None,
) -> DataFrame:
    """Read a cohort table from a database, a path or the catalog, deriving ``day`` if missing.

    A path can also point to Parquet written by another tool, where ``timestamp_utc`` may have a
    timestamp type. Database tables are read directly, in parallel over ranges of ``split_on`` if set.
    """
    if database:
        df = database.table(spark, table, split_on)
    elif (stored_table := StoredTable(spark, table)).exists():
        df = stored_table.read()
    elif "/" not in table:
        df = spark.table(table)
    elif SharedPath(spark, table).exists():
        df = spark.read.parquet(table)
    else:
        raise FileNotFoundError(f"No cohort table at {table}")
    if "timestamp_utc" not in df.columns:
        return df
    timestamp = col("timestamp_utc")
    dtype = dict(df.dtypes)["timestamp_utc"]
    if dtype.startswith("timestamp"):
        utc_time = (
            epoch_to_utc_datetime(unix_micros(timestamp), "microsecond")
            if dtype == "timestamp"
            else timestamp
        )
        df = df.withColumn(
            "timestamp_utc", format_utc(concat(format_iso_datetime(utc_time), lit("Z")))
        )
    return (
        df
        if "day" in df.columns
        else df.withColumn("day", extract_local_date(timestamp))
    )


def load_or_build_cohorts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    cohort_table: str | None,
    columns: Sequence[str] = COHORT_COLUMNS,
    database: Database | None = None,
) -> DataFrame:
    """Load a cohort table with :func:`read_cohorts`.

    If no table is given, build and store one first with only the required ``columns``.
    """
    if cohort_table:
        return read_cohorts(spark, cohort_table, database)
    pipeline = StudyPipeline(spark, data_dir, settings)
    readings, windows = select_cohort_readings(
        pipeline.inputs.readings(), settings, *columns
    )
    pipeline.cohorts.replace(assign_windows(readings, windows, "cohort"))
    return pipeline.cohorts.read()


def time_splitter(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source: ReadingSource | None = None,
) -> DataFrame:
    """Split the pollutant's date range into training and validation windows.

    For a date-partitioned ``source``, only partitions near either end of the range are read.
    """
    inputs = Inputs(spark, data_dir, source)
    date_bounds = find_date_bounds(
        inputs.readings(), settings.split, inputs.reading_months()
    )
    windows = build_windows(spark, date_bounds, settings.split)
    return windows_to_df(spark, windows).select(*COHORT_KEY, "start_date", "end_date")


def cohort_builder(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    source: ReadingSource | None = None,
) -> DataFrame:
    """Write each window's cleaned, deduplicated and labelled readings to the ``cohorts`` table.

    Logs the number of rows dropped by each cleaning step and any empty windows.
    """
    pipeline = StudyPipeline(spark, data_dir, settings, output, source)
    return pipeline.store_cohorts(pipeline.find_windows()).select(*COHORT_COLUMNS)


def satellite_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    database: Database | None = None,
    pixel_store: str | None = None,
) -> DataFrame:
    """Sample every collection at each stored cohort row and average the bands per location."""
    cohorts = _load_cohorts_for_sampling(
        spark, data_dir, settings, cohort_table, COORDINATE_COLUMNS, database
    )
    imagery = load_imagery(
        cohorts, Inputs(spark, data_dir), settings.collections, pixel_store
    )
    return place_features(cohorts, imagery)


def follow_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    pixel_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each location's band means as new cohort rows and imagery arrive.

    New scenes are first ingested into ``pixel_store``, which defaults to a store under ``output``.
    Reruns with the same ``output`` sample new location-days from all imagery and existing ones from
    new scenes only, even if the windows have changed. The result matches ``satellite_features``.
    """
    folder = resolve_output_folder(spark, output)
    store = PixelStore(spark, pixel_store or f"{folder}/pixels")
    store.follow(Inputs(spark, data_dir), settings.collections)
    store.compact(settings.collections)
    cohorts = load_or_build_cohorts(
        spark, data_dir, settings, cohort_table, COORDINATE_COLUMNS
    )
    return SampledDays(store, settings.collections, folder).place_means(cohorts)


def feature_builder(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    database: Database | None = None,
    pixel_store: str | None = None,
) -> DataFrame:
    """Build the model table from cohorts: target, selected columns, encodings and band means."""
    columns = [*COORDINATE_COLUMNS, *settings.features.columns]
    cohorts = _load_cohorts_for_sampling(
        spark, data_dir, settings, cohort_table, columns, database
    )
    imagery = load_imagery(
        cohorts, Inputs(spark, data_dir), settings.collections, pixel_store
    )
    return build_model_table(cohorts, imagery, settings.features)


def _load_cohorts_for_sampling(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    cohort_table: str | None,
    columns: Sequence[str],
    database: Database | None,
) -> DataFrame:
    """Load cohorts for repeated reads, querying a database only once for the required columns."""
    if not (cohort_table and database):
        return load_or_build_cohorts(spark, data_dir, settings, cohort_table, columns)
    df = read_cohorts(spark, cohort_table, database, split_on="unique_id")
    return materialise(
        df.select([name for name in df.columns if name in (*ROW_KEY, "day", *columns)])
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return summary statistics for each window.

    The pipeline stops after writing the cohorts, then resumes using only the state in the output
    folder, as it would after a failure.
    """
    folder = resolve_output_folder(spark, output)
    Inputs(spark, data_dir).check_schemas(settings.collections)
    StudyPipeline(spark, data_dir, settings, folder).run("cohorts")
    resumed_pipeline = StudyPipeline(spark, data_dir, settings, folder)
    resumed_pipeline.run()
    return resumed_pipeline.summary()
