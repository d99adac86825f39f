"""Incremental cohort updates from a growing archive, and diffs between stored cohort versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aerocohort.concurrency import run_concurrently
from aerocohort.operators.cohorts import (
    build_cohorts,
    fill_missing_windows,
    diff_readings,
)
from aerocohort.operators.feed import apply_corrections
from aerocohort.operators.increments import daily_sizes, size_changes
from aerocohort.operators.windows import COHORT_KEY, find_windows, windows_from_df
from aerocohort.plans.stages import (
    COHORT_COLUMNS,
    StudyPipeline,
    read_cohorts,
    load_or_build_cohorts,
)
from aerocohort.session import get_shuffle_partitions, estimate_task_count
from aerocohort.settings import DEFAULTS, Settings
from aerocohort.sources.archive import MonthlyArchive
from aerocohort.sources.catalog import BucketSpec, CatalogTable, get_bucket_count
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.workspace import materialise, resolve_output_folder

VERSION_SCHEMA = "cohort_versions"

_SUMMARY_COLUMNS = ["row_count", "value_sum", "added", "removed"]
_VERSION_EXCLUDED_COLUMNS = ("attribution", "averagingperiod")


def deliver_readings(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Append readings to an archive partitioned by year and month, and count rows per partition.

    Readings are written as new files, without deduplication. If no ``archive`` directory is given,
    a new archive is created.
    """
    monthly_archive = MonthlyArchive(
        spark, archive or resolve_output_folder(spark, None, "archive")
    )
    monthly_archive.deliver(Inputs(spark, data_dir).readings())
    archive_df = spark.read.schema("unique_id bigint, year int, month int").parquet(
        monthly_archive.table.path
    )
    return archive_df.groupBy("year", "month").agg(count("*").alias("row_count"))


def follow_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the cohorts in ``output`` from an archive partitioned by year and month.

    New files are discovered automatically. Older files are read only if the windows shift, and
    then only for the newly covered months. Without new files the job is a no-op. The result has
    each window's ``row_count`` and ``value_sum``, and the number of readings this run ``added`` and
    ``removed``. After a rebuild due to changed settings or files, those two are net counts per day.

    The same scan counts the rows remaining after each cleaning step, and these counts are added
    to the ``cleaning_counts`` table.
    """
    source = MonthlyArchive(spark, data_dir).source
    pipeline = StudyPipeline(
        spark, data_dir, settings, output, source, keeps_counts=True
    )
    sizes_before = (
        materialise(daily_sizes(pipeline.cohorts.read()))
        if pipeline.cohorts.exists()
        else None
    )
    pipeline.run("cohorts")
    sizes_after = materialise(daily_sizes(pipeline.cohorts.read()))
    changes = size_changes(
        sizes_after.limit(0) if sizes_before is None else sizes_before, sizes_after
    )
    summary = fill_missing_windows(
        changes, windows_from_df(pipeline.windows.read()), _SUMMARY_COLUMNS
    )
    return summary.select(*COHORT_KEY, "cohort", *_SUMMARY_COLUMNS)


def store_cohort_version(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cohort_table: str | None = None,
    name: str = "current",
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Save the cohorts as table ``cohort_versions.<name>``, bucketed and sorted by reading ID.

    ``buckets`` defaults to the session's shuffle partition count. Versions with the same bucket
    count can be joined and grouped by reading ID without a shuffle.
    """
    cohorts = load_or_build_cohorts(spark, data_dir, settings, cohort_table)
    return spark.table(
        _store_version(cohorts, name, buckets, resolve_output_folder(spark, output))
    )


def cohort_version_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    old: str | None = None,
    new: str | None = None,
    new_as_of: date = date(2024, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """List the readings added, removed, reassigned or corrected between two cohort versions.

    A version is a catalog table or a Parquet directory written by any tool. If omitted, ``old`` is
    built from the archive, and ``new`` from the archive with feed corrections applied, up to
    ``new_as_of``. Both are bucketed as in ``store_cohort_version``, so the diff needs no shuffle.
    The bucket count is taken from a supplied version, or else estimated from the archive size.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    catalog_table = next(
        (table for table in (old, new) if table and "/" not in table), None
    )
    buckets = get_bucket_count(spark, catalog_table) if catalog_table else None
    if not buckets and not (old and new):
        buckets = max(
            get_shuffle_partitions(spark), estimate_task_count(inputs.readings())
        )

    def build_version(
        name: str, readings: DataFrame, version_settings: Settings
    ) -> str:
        windows = find_windows(readings, version_settings.split)
        cohorts = build_cohorts(
            readings, windows, version_settings.filters, buckets=buckets
        )
        return _store_version(cohorts, name, buckets, output_dir)

    def read_archive() -> DataFrame:
        return inputs.readings().drop(*_VERSION_EXCLUDED_COLUMNS)

    def build_refreshed_version() -> str:
        readings = apply_corrections(read_archive(), inputs.feed())
        return build_version(
            "refreshed", readings, settings.with_split(as_of=new_as_of)
        )

    versions = run_concurrently(
        spark,
        lambda: old or build_version("archived", read_archive(), settings),
        lambda: new or build_refreshed_version(),
    )
    return diff_readings(*(read_cohorts(spark, table) for table in versions))


def _store_version(
    cohorts: DataFrame, name: str, buckets: int | None, output_dir: str
) -> str:
    spark = cohorts.sparkSession
    bucket_spec = BucketSpec("unique_id", buckets or get_shuffle_partitions(spark))
    table = CatalogTable(spark, output_dir, VERSION_SCHEMA, name, bucket_spec)
    table.write(cohorts.select(*COHORT_COLUMNS), "replace")
    return table.name
