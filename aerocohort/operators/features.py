"""Build model tables by joining readings with imagery for their location and day."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerocohort.concurrency import run_concurrently
from aerocohort.functions.geo import COORDINATE_COLUMNS
from aerocohort.operators.categories import (
    category_codes,
    aggregate_mean_and_country,
    with_category_codes,
)
from aerocohort.operators.cleaning import deduplicate_readings, filter_valid_readings
from aerocohort.operators.cohorts import ROW_KEY
from aerocohort.operators.encoders import (
    PCA_COORDINATE_COLUMNS,
    location_axes,
    with_pca_coordinates,
)
from aerocohort.operators.joins import LookupTable
from aerocohort.operators.pixels import to_gridded_pixels
from aerocohort.operators.sampling import (
    band_means,
    match_pixel_days,
    build_weighted_lookups,
    with_band_means,
)
from aerocohort.operators.windows import COHORT_KEY, TimeWindow, assign_windows
from aerocohort.settings import Collection, FeatureSettings, FilterSettings
from aerocohort.sources.inputs import Imagery
from aerocohort.sources.workspace import materialise


def place_features(cohorts: DataFrame, imagery: Imagery) -> DataFrame:
    """Compute band means per location over the pixels sampled by all of its cohort rows.

    Each pixel is weighted by the number of rows that sample it.
    """
    matches = match_pixel_days(materialise(build_weighted_lookups(cohorts)), imagery)
    return matches.groupBy(*COORDINATE_COLUMNS).agg(*band_means(imagery, "weight"))


def compute_cohort_features(
    lookups: DataFrame, windows: Sequence[TimeWindow], imagery: Imagery
) -> DataFrame:
    """Compute band means per cohort and location from materialised weighted lookups.

    Only imagery from before the cohort's end date is used.
    """
    lookups = assign_windows(lookups, windows, "end_date")
    row_count = expr("sum(weight) FILTER (WHERE grid IS NULL) AS row_count")
    return (
        match_pixel_days(lookups, imagery, before="end_date")
        .groupBy(*COHORT_KEY, *COORDINATE_COLUMNS)
        .agg(row_count, *band_means(imagery, "weight"))
    )


def build_model_table(
    cohorts: DataFrame, imagery: Imagery, features: FeatureSettings
) -> DataFrame:
    """Return each cohort row with the selected columns, category codes and location band means.

    ``cohorts`` should be materialised. In addition to its columns, the PCA coordinates ``pca_lat``
    and ``pca_lng`` can be selected.
    """
    return build_model_table_from(
        cohorts, lambda: place_features(cohorts, imagery), imagery, features
    )


def build_model_table_from(
    cohorts: DataFrame,
    compute_location_means: Callable[[], DataFrame],
    collections: Iterable[Collection],
    features: FeatureSettings,
) -> DataFrame:
    """Like :func:`build_model_table`, but get the :func:`place_features` result from a callable."""
    mean_columns = [
        f"{band}_mean" for collection in collections for band in collection.bands
    ]
    categorical = list(dict.fromkeys(features.categorical))
    missing = set(features.columns) - {
        *cohorts.columns,
        *PCA_COORDINATE_COLUMNS,
        *mean_columns,
    }
    missing |= set(categorical) - set(cohorts.columns)
    if missing:
        raise ValueError(f"The cohort table has no columns {sorted(missing)}")
    location_lookup, code_lookup = run_concurrently(
        cohorts.sparkSession,
        lambda: LookupTable.store(compute_location_means()),
        lambda: (
            LookupTable.store(category_codes(cohorts, categorical))
            if categorical
            else None
        ),
    )
    df = location_lookup.attach_by_frequency(
        with_category_codes(cohorts, code_lookup, categorical), COORDINATE_COLUMNS
    )
    if set(PCA_COORDINATE_COLUMNS) & set(features.columns):
        axes = location_axes(
            materialise(cohorts.groupBy(*COHORT_KEY, *COORDINATE_COLUMNS).count())
        )
        df = with_pca_coordinates(df, axes)
    code_columns = [f"{name}_code" for name in categorical]
    return df.select(
        *dict.fromkeys([*ROW_KEY, *features.columns, *code_columns, *mean_columns])
    )


def daily_features(
    readings: DataFrame, imagery: Imagery, filters: FilterSettings
) -> DataFrame:
    """Average the cleaned readings per location and day, and add that day's band means."""
    clean_df = deduplicate_readings(
        filter_valid_readings(readings, filters),
        *COORDINATE_COLUMNS,
        "day",
        "value",
        "country",
    )
    return with_band_means(
        aggregate_mean_and_country(clean_df, [*COORDINATE_COLUMNS, "day"]), imagery
    )


def compute_grid_features(
    pixels: DataFrame, collection: Collection, imagery: Imagery
) -> DataFrame:
    """Compute band means for the centre point and day of each valid pixel in a collection."""
    points = to_gridded_pixels(pixels, collection).selectExpr(
        "longitude AS x", "latitude AS y", "day"
    )
    return with_band_means(points.distinct(), imagery)
