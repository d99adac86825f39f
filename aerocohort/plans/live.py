"""Backfill jobs that replay stored input through a streaming table and return its result.

Rerunning a job with the same ``output`` folder resumes from its checkpoint and processes only new
files. To run continuously, instantiate the job's class from ``aerocohort.streaming`` and call
``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from aerocohort.models.forest import ForestSettings
from aerocohort.models.place_forests import SpatialForests
from aerocohort.operators.windows import find_windows, windows_to_df, windows_from_df
from aerocohort.plans.forests import PLACE_FOREST, rows_and_profiles
from aerocohort.settings import AOD, DEFAULTS, LANDCOVER, POPULATION, Settings
from aerocohort.sources.inputs import Inputs
from aerocohort.sources.schemas import pixel_table_name
from aerocohort.sources.stored import StoredTable
from aerocohort.sources.workspace import resolve_output_folder, create_small_df
from aerocohort.streaming.backfill import Backlog, backfill
from aerocohort.streaming.messages import (
    CleanReadings,
    HourlyMeans,
    LatestReadings,
    ReportingSessions,
    StaticEnrichment,
)
from aerocohort.streaming.readings import CohortRouting, PixelMatches, SlidingAlerts
from aerocohort.streaming.scoring import SCORED_SCHEMA, ModelScoring


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stream cleaned, deduplicated feed messages into a table."""
    job = CleanReadings(
        spark, resolve_output_folder(spark, output, "clean_readings"), settings.filters
    )
    return backfill(job, _feed_backlog(Inputs(spark, data_dir)))


def stream_hourly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly means per station from the feed, separating out late-arriving messages."""
    job = HourlyMeans(spark, resolve_output_folder(spark, output, "hourly_means"))
    return backfill(job, _feed_backlog(Inputs(spark, data_dir)))


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest reading per station and pollutant."""
    job = LatestReadings(spark, resolve_output_folder(spark, output, "latest_readings"))
    return backfill(job, _feed_backlog(Inputs(spark, data_dir)))


def stream_static_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming feed readings with population and land cover."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output, "static_enrichment")
    job = StaticEnrichment(spark, folder, inputs.imagery([POPULATION, LANDCOVER]))
    return backfill(job, _feed_backlog(inputs))


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each station's continuous reporting sessions and the outages between them."""
    job = ReportingSessions(
        spark, resolve_output_folder(spark, output, "reporting_sessions")
    )
    return backfill(job, _feed_backlog(Inputs(spark, data_dir)))


def stream_cohort_routing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Route incoming readings to cohorts using fixed windows, and maintain running totals.

    The windows are computed and persisted on the first run, so later readings do not shift them.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output, "cohort_routing")
    windows_table = StoredTable(spark, f"{folder}/windows")
    if not windows_table.exists():
        windows_table.replace(
            windows_to_df(spark, find_windows(inputs.readings(), settings.split))
        )
    job = CohortRouting(
        spark, folder, windows_from_df(windows_table.read()), settings.filters
    )
    return backfill(job, _readings(inputs))


def stream_sliding_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a station's 24-hour rolling mean exceeds the threshold."""
    job = SlidingAlerts(spark, resolve_output_folder(spark, output, "sliding_alerts"))
    return backfill(job, _readings(Inputs(spark, data_dir)))


def stream_aod_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the readings stream to the AOD pixel stream, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    job = PixelMatches(spark, resolve_output_folder(spark, output, "aod_matching"), AOD)
    pixel_backlog = Backlog(
        inputs.pixels(AOD).drop("image_id"), inputs.location(pixel_table_name(AOD))
    )
    return backfill(job, _readings(inputs), pixel_backlog)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    forest: ForestSettings = PLACE_FOREST,
    output: str | None = None,
) -> DataFrame:
    """Score clean feed messages with the saved spatial forest model for the latest set.

    Uses the model that ``forest_regression`` saved in ``output``, or trains and saves one if none
    exists. ``place_level`` is the mean training value at the message's location. If there are no
    training rows, no model is fitted and an empty DataFrame is returned.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    model_dir = f"{folder}/place_forests"
    if not StoredTable(spark, f"{model_dir}/latest").exists():
        _, profiles = rows_and_profiles(inputs, settings)
        SpatialForests.train(
            profiles, settings.band_means, forest, model_dir, only_set=0
        )
    model = SpatialForests.load(spark, model_dir)
    if 0 not in model.forests:
        return create_small_df(spark, [], SCORED_SCHEMA)
    job = ModelScoring(spark, f"{folder}/model_scoring", model, settings.filters)
    return backfill(job, _feed_backlog(inputs))


def _feed_backlog(inputs: Inputs) -> Backlog:
    return Backlog(inputs.feed(), inputs.location("reading_feed"))


def _readings(inputs: Inputs) -> Backlog:
    """Return the archive as a backlog, with only the columns used by filters and streaming jobs."""
    columns = (
        "unique_id",
        "date",
        "parameter",
        "location",
        "value",
        "city",
        "country",
        "coordinates",
    )
    return Backlog(inputs.readings().select(*columns), inputs.location("readings"))
